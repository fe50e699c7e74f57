"""Shortest distances and earliest arrivals."""
