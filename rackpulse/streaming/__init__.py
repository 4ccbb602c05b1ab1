"""Structured Streaming jobs over the metric topics."""
