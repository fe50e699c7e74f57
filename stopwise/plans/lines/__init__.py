"""Reports on lines, their operators and their stops."""
