SELECT book, loan_id, threshold_days, snapshot_date AS alert_date, days_past_due, principal_balance
FROM loan_snapshots JOIN (VALUES (1), (31), (61), (150)) AS _ (threshold_days) ON days_past_due >= threshold_days
QUALIFY row_number() OVER (PARTITION BY book, loan_id, threshold_days ORDER BY snapshot_date, snapshot_id) = 1
