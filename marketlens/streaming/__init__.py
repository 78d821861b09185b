"""Structured Streaming ingestion of the marketplace tables."""
