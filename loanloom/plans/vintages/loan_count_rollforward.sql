-- uses: loan_base
WITH loans AS (
    SELECT product, last_day(funding_date) AS entered,
        least(charge_off_date, refi_date, paid_off_date) AS first_outcome,
        last_day(if(first_outcome < funding_date, funding_date, first_outcome)) AS left_in,
        list_position([charge_off_date, refi_date, paid_off_date], first_outcome) AS cause
    FROM loan_base WHERE funding_date <= DATE '2020-02-29'
), months AS (
    SELECT product,
        last_day(unnest(generate_series(date_trunc('month', min(entered)), DATE '2020-02-29', INTERVAL 1 MONTH)))
            AS month_end
    FROM loans
    GROUP BY product
)
SELECT product, month_end,
    count(*) FILTER (entered < month_end AND (left_in < month_end) IS NOT TRUE) AS opening_loans,
    count(*) FILTER (entered = month_end) AS funded,
    count(*) FILTER (left_in = month_end AND cause = 3) AS paid_off,
    count(*) FILTER (left_in = month_end AND cause = 2) AS refinanced,
    count(*) FILTER (left_in = month_end AND cause = 1) AS charged_off,
    count(*) FILTER (entered <= month_end AND (left_in <= month_end) IS NOT TRUE) AS closing_loans
FROM months JOIN loans USING (product)
GROUP BY ALL
