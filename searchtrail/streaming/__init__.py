"""Structured Streaming jobs that incrementally update stored tables as log lines and files arrive."""
