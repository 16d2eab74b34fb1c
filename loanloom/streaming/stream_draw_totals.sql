WITH newest AS (
    SELECT *, effective.upper IS NULL AND asserted.upper IS NULL AS is_open
    FROM draws
    WHERE effective IS NOT NULL AND asserted IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY draw_id
        ORDER BY asserted.lower DESC NULLS LAST, effective.lower DESC NULLS LAST, is_open DESC,
            draw_status_id DESC NULLS LAST, draw_amount DESC NULLS LAST,
            draw_effective_date DESC NULLS LAST, loan_transaction_id DESC NULLS LAST
    )
)
SELECT last_day(draw_effective_date) AS draw_month, count(*) AS draw_count,
    coalesce(sum(draw_amount), 0) AS subsequent_draws
FROM newest JOIN loan_transactions ON transaction_id = loan_transaction_id
WHERE is_open AND draw_status_id = 2 AND draw_effective_date IS NOT NULL AND transaction_type <> 'origination'
GROUP BY ALL
