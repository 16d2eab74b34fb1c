-- uses: screened_applications first_payment_default_90 snapshot_outcomes
WITH combined AS (
    SELECT *, loan_funded = 1 AS funded, funded AND rescission = 0 AS live
    FROM screened_applications
    LEFT JOIN (SELECT loan_num, fpd_90 FROM first_payment_default_90) USING (loan_num)
    LEFT JOIN snapshot_outcomes ON loan_id = loan_num
    WHERE book = 'second' AND application_date <= DATE '2020-01-31'
)
SELECT application_number, loan_num, application_date,
    CASE previous_customer WHEN '1' THEN 'VIP' WHEN '2' THEN 'Returning' ELSE 'New' END AS cust_type,
    if(state_code IS NULL OR state_code IN ('OH', 'TX'), state_code, 'Non-CSO') AS state_adj,
    channel AS source, applied,
    if(rescission = 0, loan_funded, 0) AS loan_funded,
    if(live, loan_funded_date, NULL) AS funding_date,
    if(live, loan_paid_off_date, NULL) AS paid_off_date,
    if(funded, fpd_90, NULL) AS fpd,
    if(live, nullif(paid_off, 0), NULL) AS paid_off,
    if(funded, nullif(charge_off, 0), NULL) AS charge_off,
    if(live, loan_actual_amount, 0) AS loan_amount,
    CAST(if(live, effective_apr, 0) AS DECIMAL(9, 4)) AS loan_apr,
    if(live, loan_term_in_days, 0) AS loan_term
FROM combined
