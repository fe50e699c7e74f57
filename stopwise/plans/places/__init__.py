"""Bus stops in relation to zones, terminals and health units."""
