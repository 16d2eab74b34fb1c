"""The five monthly reports, plus the month-end close, backfill and restatement jobs."""
