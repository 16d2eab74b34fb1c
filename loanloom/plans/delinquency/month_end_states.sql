-- uses: corrected_snapshots
SELECT book, loan_id, snapshot_date AS month_end, principal_balance, loan_status_id = 4 AS is_open,
    CASE
        WHEN is_open AND days_past_due <= 0 THEN 'current'
        WHEN is_open AND days_past_due <= 30 THEN 'dpd30'
        WHEN is_open AND days_past_due <= 60 THEN 'dpd60'
        WHEN is_open AND days_past_due > 60 THEN 'dpd90'
        WHEN loan_status_id = 5 AND loan_sub_status_id IN (26, 27) THEN 'paid_off'
        WHEN loan_status_id = 5 AND loan_sub_status_id = 31 THEN 'charged_off'
    END AS loan_state
FROM corrected_snapshots
WHERE day(snapshot_date + 1) = 1 AND snapshot_date <= DATE '2020-02-29' AND loan_state IS NOT NULL
