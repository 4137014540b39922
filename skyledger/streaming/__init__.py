"""Structured Streaming jobs that ingest responses from landing directories."""
