"""Structured Streaming forms of the command-log jobs."""
