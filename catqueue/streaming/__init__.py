"""Structured Streaming jobs over lookup responses as they land."""
