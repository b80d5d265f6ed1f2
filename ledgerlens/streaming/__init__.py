"""Structured Streaming jobs: archive ingestion and filing-receipt counts."""
