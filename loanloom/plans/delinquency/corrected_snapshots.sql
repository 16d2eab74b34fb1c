-- The last correction of each loan and day.
FROM loan_snapshots
QUALIFY row_number() OVER (PARTITION BY book, loan_id, snapshot_date ORDER BY snapshot_id DESC) = 1
