"""Structured Streaming ingestion of delivered lines into keyed tables."""
