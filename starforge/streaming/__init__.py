"""Structured Streaming jobs: order ingestion and running daily revenue."""
