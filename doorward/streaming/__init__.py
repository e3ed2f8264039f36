"""Structured Streaming jobs. Each accepts a message stream from any source."""
