"""Scheduled and observed trips."""
