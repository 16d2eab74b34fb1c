-- uses: loan_base reported_month_ends
SELECT application_number, snapshot_date, lms, loan_num, application_date, funding_date,
    cust_type, product, loan_type, state_adj, source,
    sum(if(days_past_due = 0, principal_balance, 0)) AS current_principal,
    sum(if(days_past_due > 0 AND days_past_due <= 30, principal_balance, 0)) AS t30dpd_principal,
    sum(if(days_past_due > 30, principal_balance, 0)) AS t60dpd_principal,
    sum(if(days_past_due >= 0, principal_balance, 0)) AS principal
FROM loan_base JOIN loan_snapshots ON loan_id = loan_num
WHERE book = 'main' AND lms = 'LP' AND days_past_due <= 60
    AND snapshot_date IN (FROM reported_month_ends)
    AND loan_status_text IN ('Active', 'Closed') AND loan_sub_status_id NOT IN (36, 39)
GROUP BY ALL
