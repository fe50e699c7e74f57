"""Structured Streaming jobs that incrementally update tables as GPS files arrive."""
