"""Structured Streaming jobs: incremental ingestion and the live daily table."""
