"""Structured Streaming jobs: continuous landing, feed parsing and daily revenue."""
