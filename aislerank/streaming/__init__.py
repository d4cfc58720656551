"""Structured Streaming jobs over requests, orders and reviews."""
