"""Structured Streaming jobs over the live order-line feed."""
