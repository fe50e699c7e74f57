"""Queries on stored data: feed deliveries, catalogs and databases."""
