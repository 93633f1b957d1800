"""Structured Streaming ingestion of arriving segments."""
