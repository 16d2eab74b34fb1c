SELECT book, loan_id, snapshot_id, snapshot_date, loan_status_id, loan_sub_status_id, days_past_due, principal_balance
FROM loan_snapshots
QUALIFY row_number() OVER (PARTITION BY book, loan_id ORDER BY snapshot_date DESC, snapshot_id DESC) = 1
