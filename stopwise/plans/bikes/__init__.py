"""Bike rentals."""
