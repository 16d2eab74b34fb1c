-- uses: later_draws loan_base
WITH matched AS (
    SELECT *, last_day(funding_date) AS funding_month, age(draw_month, funding_month) AS elapsed
    FROM later_draws LEFT JOIN (FROM loan_base WHERE product = 'LOC') USING (loan_num)
)
SELECT loan_num, last_day(application_date) AS app_month, funding_month, draw_month,
    cust_type, 'LOC' AS product, 'draw' AS loan_type, state_adj, source,
    CAST(12 * year(elapsed) + month(elapsed) + 1 AS INTEGER) AS trans_month,
    sum(draw_amount) AS subsequent_draws
FROM matched
GROUP BY ALL
