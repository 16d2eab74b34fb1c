"""Borrower-level analyses: retention, loan chains and rollovers."""
