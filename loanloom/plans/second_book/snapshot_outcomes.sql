SELECT loan_id,
    if(loan_status_id = 5 AND loan_sub_status_id IN (26, 27) AND principal_balance <= 0, 1, 0) AS paid_off,
    if(loan_status_id IN (4, 5) AND days_past_due >= 150, 1, 0) AS charge_off,
    if(loan_status_id = 5 AND loan_sub_status_id = 36, 1, 0) AS rescission
FROM loan_snapshots
WHERE book = 'second' AND snapshot_date = DATE '2020-01-31'
