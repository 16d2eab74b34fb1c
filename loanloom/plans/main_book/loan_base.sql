-- DuckDB divides decimals as doubles, so the monthly payment is worked out in whole units of 1e-8.
-- uses: labelled_applications
WITH priced AS (
    SELECT *, loan_funded = 1 AS funded,
        CAST(CAST(payment_amount AS DECIMAL(38, 2)) * 100 AS HUGEINT) * loan_number_of_payments * 30000000 AS units,
        nullif(CAST(loan_term_in_days AS HUGEINT), 0) AS days,
        sign(units) * sign(days) * ((2 * abs(units) + abs(days)) // (2 * abs(days))) AS monthly_units
    FROM labelled_applications LEFT JOIN fallback_rates USING (loan_num)
)
SELECT application_number, application_date, cust_type, product, loan_type, state_adj, source,
    lms, loan_num, applied, loan_funded,
    if(funded, if(product = 'LOC', loan_contract_date, loan_funded_date), NULL) AS funding_date,
    if(funded AND (product = 'Plus' OR refinance_payoff_flag = 0), loan_paid_off_date, NULL) AS paid_off_date,
    if(funded, loan_charge_off_date, NULL) AS charge_off_date,
    if(funded AND product <> 'Plus' AND refinance_payoff_flag = 1, loan_paid_off_date, NULL) AS refi_date,
    if(funded, first_payment_default, NULL) AS fpd,
    if(funded, loan_actual_amount, 0) AS loan_amount,
    if(funded, loan_approved_amount, 0) AS line_amount,
    if(funded, loan_term_in_days, 0) AS loan_term,
    if(funded, loan_expected_roi_adjusted, 0) AS loan_npv,
    CAST(
        if(funded AND lms IS NOT NULL, coalesce(effective_apr, if(lms = 'EPIC', annualpercentrate, NULL)), 0)
        AS DECIMAL(9, 4)
    ) AS loan_apr,
    CASE
        WHEN funded IS NOT TRUE THEN 0
        WHEN product = 'LOC' THEN payment_amount
        ELSE CAST(coalesce(monthly_units, 0) AS DECIMAL(30, 0)) * 0.00000001
    END AS monthly_pmt
FROM priced
