"""Structured Streaming maintenance of staged orders and derived tables."""
