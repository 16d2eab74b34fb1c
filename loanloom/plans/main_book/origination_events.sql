-- uses: loan_base
SELECT application_number, lms, loan_num,
    last_day(application_date) AS app_month, last_day(funding_date) AS funding_month,
    cust_type, product, loan_type, state_adj, source,
    if(funding_date IS NULL, NULL, 1) AS trans_month,
    CAST(applied AS BIGINT) AS total_apps,
    CAST(loan_funded AS BIGINT) AS total_loans,
    CAST(loan_amount AS DECIMAL(38, 2)) AS total_amount_funded,
    CAST(line_amount AS DECIMAL(38, 2)) AS total_line_approved,
    total_amount_funded * loan_apr AS total_apr,
    (CAST(loan_term AS BIGINT) + if(product = 'Plus', 0, 15 * sign(loan_term))) // 30 AS total_loan_term,
    monthly_pmt AS total_pmt,
    CAST(loan_npv AS DECIMAL(38, 2)) AS total_npv,
    total_amount_funded * fpd AS total_fpd_count
FROM loan_base
