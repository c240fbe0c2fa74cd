"""Structured Streaming jobs that update metrics incrementally as log files arrive."""
