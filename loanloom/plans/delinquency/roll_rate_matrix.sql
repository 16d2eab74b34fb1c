-- uses: month_end_states
WITH moves AS (
    SELECT earlier.book, earlier.month_end, earlier.loan_state AS from_state, later.loan_state AS to_state,
        count(*) AS loans, coalesce(sum(earlier.principal_balance), 0) AS principal
    FROM month_end_states AS earlier JOIN month_end_states AS later USING (book, loan_id)
    WHERE earlier.is_open AND later.month_end = last_day(earlier.month_end + 1)
    GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY book, month_end, from_state) AS roll_rate FROM moves
