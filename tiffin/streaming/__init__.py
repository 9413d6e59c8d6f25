"""Structured Streaming jobs over the order, delivery and feed tables."""
