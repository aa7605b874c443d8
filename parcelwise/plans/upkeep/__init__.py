"""Data ingestion and incremental updates to stored tables."""
