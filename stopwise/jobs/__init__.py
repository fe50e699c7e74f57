"""Idempotent batch jobs that load files and maintain stored tables."""
