"""Structured Streaming jobs: CSV ingestion and result tables updated incrementally from a feed."""
