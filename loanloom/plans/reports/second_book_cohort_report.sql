-- uses: second_book_loan_base mailing_volume
WITH loans AS (
    SELECT *, last_day(application_date) AS app_month, last_day(funding_date) AS funding_month,
        CAST(loan_amount AS DECIMAL(38, 2)) AS amount, age(paid_off_date, funding_date) AS life
    FROM second_book_loan_base
), entries AS (
    SELECT 'origination' AS kind, if(funding_date IS NULL, NULL, 1) AS trans_month, * FROM loans
    UNION ALL BY NAME
    SELECT 'payoff' AS kind, CAST(12 * year(life) + month(life) + 1 AS INTEGER) AS trans_month, *
    FROM loans WHERE paid_off = 1 AND charge_off IS NULL
    UNION ALL BY NAME
    SELECT 'charge_off' AS kind, * FROM loans WHERE charge_off = 1
    UNION ALL BY NAME
    SELECT 'mail' AS kind, 'New' AS cust_type, 'DM' AS source, * FROM mailing_volume WHERE book = 'second'
)
SELECT app_month, funding_month, cust_type, 'Core' AS product, state_adj, source, trans_month,
    sum(if(kind = 'mail', total_letters, 0)) AS total_letters,
    sum(if(kind = 'origination', applied, 0)) AS total_apps,
    sum(if(kind = 'origination', loan_funded, 0)) AS total_loans,
    sum(if(kind = 'origination', amount, 0)) AS total_amount_funded,
    sum(if(kind = 'origination', amount * loan_apr, 0)) AS total_apr,
    sum(if(kind = 'origination', loan_term // 30, 0)) AS total_loan_term,
    sum(if(kind = 'origination', amount * fpd, 0)) AS total_fpd_count,
    count(*) FILTER (kind = 'payoff') AS total_paid_off,
    count(*) FILTER (kind = 'charge_off') AS total_charge_off
FROM entries
GROUP BY ALL
