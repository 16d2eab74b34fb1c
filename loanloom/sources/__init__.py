"""Warehouse table schemas, and readers for batch, streaming and CSV sources."""
