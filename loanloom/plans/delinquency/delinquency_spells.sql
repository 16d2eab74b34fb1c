-- uses: corrected_snapshots
WITH days AS (
    SELECT *, min(if(days_past_due <= 0, snapshot_date, NULL))
        OVER (PARTITION BY book, loan_id ORDER BY snapshot_date DESC) AS cured_on
    FROM corrected_snapshots WHERE days_past_due IS NOT NULL
)
SELECT book, loan_id,
    CAST(row_number() OVER (PARTITION BY book, loan_id ORDER BY min(snapshot_date)) AS INTEGER) AS spell_number,
    min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS snapshot_count,
    max(days_past_due) AS peak_days_past_due,
    first(principal_balance ORDER BY snapshot_date) AS opening_principal, cured_on
FROM days
WHERE days_past_due > 0
GROUP BY book, loan_id, cured_on
