"""Structured Streaming jobs: bronze ingestion, silver cleansing, gold window metrics."""
