WITH paid AS (
    FROM applications
    WHERE book = 'main' AND state_code NOT IN ('CA', 'KS', 'OH', 'TN')
        AND loan_paid_off_date BETWEEN DATE '2018-12-01' AND DATE '2019-12-31'
), successors AS (
    SELECT lms AS retention_lms, loan_num AS retention_loan_num, 1 AS found,
        loan_funded_date AS retention_funded_date, previous_customer AS next_code
    FROM applications WHERE book = 'main' AND loan_funded = 1 AND refinance_loan_flag = 0
)
SELECT application_number, if(loan_funded = 1, loan_paid_off_date, NULL) AS paid_off_date,
    if(previous_customer IN ('1', '2'), 'Previous', 'New') AS cust_type,
    coalesce(found, 0) AS retention_count, retention_funded_date,
    CAST(loan_paid_off_date - loan_funded_date AS INTEGER) AS paid_off_days,
    CAST(retention_funded_date - loan_paid_off_date AS INTEGER) AS retention_days,
    CASE next_code IN ('1', '2') WHEN true THEN 'Previous' WHEN false THEN 'New' END AS next_cust_type
FROM paid
JOIN retention_links USING (lms, loan_num)
LEFT JOIN successors USING (retention_lms, retention_loan_num)
