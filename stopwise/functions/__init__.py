"""Column expressions for text, wall-clock time, coordinates, polygons and hexagons."""
