"""Structured Streaming jobs that update tables as files, readings and scores arrive."""
