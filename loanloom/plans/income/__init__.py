"""Loan income: amortization schedules, payment allocation and portfolio yield."""
