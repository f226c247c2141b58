"""Structured Streaming versions of the ingestion, feature extraction and reporting jobs."""
