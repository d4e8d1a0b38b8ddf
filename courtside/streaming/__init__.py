"""Structured Streaming jobs over arriving match deliveries."""
