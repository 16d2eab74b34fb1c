"""Builders for small synthetic test warehouses, and helpers for comparing results."""
