"""Structured Streaming jobs that ingest change records and keep derived tables up to date."""
