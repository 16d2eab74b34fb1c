"""Delinquency analyses based on the status snapshot archive."""
