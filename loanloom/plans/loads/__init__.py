"""Batch loads and incremental refreshes of stored tables."""
