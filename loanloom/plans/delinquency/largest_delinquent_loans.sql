-- uses: corrected_snapshots
WITH late AS (
    SELECT *, CAST(least(ceil(days_past_due / 30) * 30, 330) AS INTEGER) AS aging_bucket
    FROM corrected_snapshots WHERE loan_status_id = 4 AND days_past_due > 0 AND principal_balance > 0
)
SELECT book, snapshot_date, aging_bucket,
    CAST(row_number() OVER (bucket ORDER BY principal_balance DESC, loan_id) AS INTEGER) AS list_rank,
    loan_id, days_past_due, principal_balance,
    principal_balance / sum(principal_balance) OVER bucket AS bucket_share
FROM late
WINDOW bucket AS (PARTITION BY book, snapshot_date, aging_bucket)
QUALIFY list_rank <= 20
