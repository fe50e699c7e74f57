"""Bus stop centrality, overall and by hour."""
