WITH last_known AS (
    SELECT * EXCLUDE (book) FROM loan_snapshots
    WHERE book = 'main' AND snapshot_date <= DATE '2020-02-29'
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date DESC, snapshot_id DESC) = 1
)
SELECT application_number, loan_num,
    CASE
        WHEN loan_charge_off_date <= DATE '2020-02-29' THEN 'charged_off'
        WHEN loan_paid_off_date <= DATE '2020-02-29' THEN 'paid_off'
        ELSE 'open'
    END AS by_dates,
    CASE
        WHEN loan_id IS NULL THEN 'missing'
        WHEN loan_status_id = 4 THEN 'open'
        WHEN loan_status_id = 5 AND loan_sub_status_id IN (26, 27) THEN 'paid_off'
        WHEN loan_status_id = 5 AND loan_sub_status_id = 31 THEN 'charged_off'
        WHEN loan_status_id = 5 AND loan_sub_status_id IN (36, 39) THEN 'cancelled'
        ELSE 'unknown'
    END AS by_snapshot,
    snapshot_date, principal_balance
FROM applications LEFT JOIN last_known ON loan_id = loan_num
WHERE book = 'main' AND lms = 'LP' AND loan_funded = 1 AND loan_funded_date <= DATE '2020-02-29'
    AND by_dates <> by_snapshot
