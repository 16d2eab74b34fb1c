"""Scoring models. Each is trained on an earlier period, saved, and reloaded to score a later period."""
