-- uses: aged_balances
SELECT application_number, lms, loan_num,
    last_day(application_date) AS app_month, last_day(funding_date) AS funding_month,
    cust_type, product, loan_type, state_adj, source,
    CAST(12 * year(elapsed) + month(elapsed) + 1 AS INTEGER) AS trans_month,
    sum(current_principal) AS total_current_principal,
    sum(t30dpd_principal) AS total_30dpd_principal,
    sum(t60dpd_principal) AS total_60dpd_principal,
    sum(principal) AS total_principal
FROM (SELECT *, age(snapshot_date, funding_date) AS elapsed FROM aged_balances)
GROUP BY ALL
