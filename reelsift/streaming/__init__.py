"""Structured Streaming jobs. Each takes a streaming DataFrame and an output path, and can be stopped at any time."""
