"""Structured Streaming jobs that update the study's tables as new files arrive."""
