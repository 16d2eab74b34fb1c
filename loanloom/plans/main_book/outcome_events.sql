-- uses: loan_base
WITH outcomes AS (
    SELECT 'payoff' AS event_type, paid_off_date AS event_date, * FROM loan_base WHERE charge_off_date IS NULL
    UNION ALL SELECT 'charge_off', charge_off_date, * FROM loan_base
    UNION ALL SELECT 'refi', refi_date, * FROM loan_base
), aged AS (
    SELECT *, age(event_date, funding_date) AS elapsed, 12 * year(elapsed) + month(elapsed) AS completed
    FROM outcomes WHERE event_date IS NOT NULL
)
SELECT event_type, application_number, lms, loan_num,
    last_day(application_date) AS app_month, last_day(funding_date) AS funding_month,
    cust_type, product, loan_type, state_adj, source, event_date,
    CAST(CASE event_type
        WHEN 'payoff' THEN completed + 1
        WHEN 'charge_off' THEN completed - 1
        ELSE date_diff('month', funding_date, event_date)
    END AS INTEGER) AS trans_month
FROM aged
