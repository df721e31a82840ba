"""Structured Streaming jobs that update tables as new files and documents arrive."""
