"""Structured Streaming jobs over arriving pages and transaction records."""
