-- uses: corrected_snapshots reported_month_ends
WITH neighbors AS (
    SELECT book, loan_id, snapshot_date AS previous_date, principal_balance AS previous_principal,
        lead(snapshot_date) OVER (PARTITION BY book, loan_id ORDER BY snapshot_date) AS next_date
    FROM corrected_snapshots
)
SELECT book, loan_id, month_end, previous_date, next_date, previous_principal
FROM neighbors JOIN reported_month_ends ON previous_date < month_end AND month_end < next_date
