"""Structured Streaming ingestion of item report lines."""
