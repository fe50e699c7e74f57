"""Building, exporting and inspecting the transit graph."""
