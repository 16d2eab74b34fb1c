WITH loans AS (
    SELECT loan_num AS loan_id, last_day(min(loan_funded_date)) AS funding_month
    FROM applications
    WHERE book = 'main' AND lms = 'LP' AND loan_funded = 1 AND loan_funded_date IS NOT NULL
    GROUP BY loan_num
), flows AS (
    SELECT funding_month,
        CAST(greatest(date_diff('month', funding_month, transaction_date), 0) AS INTEGER) AS month_index,
        sum(if(transaction_type IN ('origination', 'advance'), amount, 0)) AS disbursed,
        sum(if(transaction_type = 'payment', amount, 0)) AS collected,
        sum(if(transaction_type = 'write_off', amount, 0)) AS written_off
    FROM loan_transactions JOIN loans USING (loan_id)
    WHERE transaction_type IN ('origination', 'advance', 'payment', 'write_off')
        AND transaction_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, collected - disbursed AS net_cash,
    sum(collected - disbursed) OVER (PARTITION BY funding_month ORDER BY month_index) AS cum_net_cash
FROM flows
