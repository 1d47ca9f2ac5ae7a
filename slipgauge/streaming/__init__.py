"""Structured Streaming jobs that incrementally update warehouse tables as site records arrive."""
