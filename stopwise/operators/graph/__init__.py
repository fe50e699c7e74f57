"""Tables, hourly slices and algorithms for the transit property graph."""
