-- uses: corrected_snapshots
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY book, loan_id ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY book, loan_id, loan_status_id, loan_sub_status_id ORDER BY snapshot_date)
        AS days_in_other_statuses
    FROM corrected_snapshots
)
SELECT book, loan_id, min(snapshot_date) AS valid_from,
    lead(min(snapshot_date)) OVER (PARTITION BY book, loan_id ORDER BY min(snapshot_date)) AS valid_to,
    loan_status_id, loan_sub_status_id, count(*) AS snapshot_count, max(days_past_due) AS max_days_past_due
FROM days
GROUP BY book, loan_id, loan_status_id, loan_sub_status_id, days_in_other_statuses
