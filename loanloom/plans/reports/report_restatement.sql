-- uses: monthly_run_entries
WITH cells AS (
    FROM (
        SELECT * EXCLUDE (subsequent_draws), report_date = DATE '2020-01-31' AS is_old
        FROM monthly_run_entries WHERE product = 'Core' AND report_date >= DATE '2020-01-31'
    ) UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('^total_')))
), compared AS (
    SELECT app_month, funding_month, cust_type, product, loan_type, state_adj, source, trans_month, measure,
        coalesce(sum(amount) FILTER (is_old), 0) AS old_value,
        coalesce(sum(amount) FILTER (NOT is_old), 0) AS new_value,
        coalesce(sum(if(is_old, -amount, amount)), 0) AS difference,
        NOT bool_or(is_old) AS is_new_row
    FROM cells
    GROUP BY ALL
)
FROM compared WHERE difference <> 0
