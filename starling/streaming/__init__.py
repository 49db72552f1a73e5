"""Structured Streaming ingestion of arriving extract rows."""
