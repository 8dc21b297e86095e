"""Structured Streaming ingestion of the sales topic into the raw zone."""
