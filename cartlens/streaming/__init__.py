"""Structured Streaming jobs over order and line files as they land."""
