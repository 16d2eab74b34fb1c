-- uses: month_end_states roll_rate_matrix
WITH RECURSIVE open_loans AS (
    FROM month_end_states WHERE is_open AND month_end = DATE '2020-02-29'
), states AS (
    SELECT book, unnest(['current', 'dpd30', 'dpd60', 'dpd90', 'paid_off', 'charged_off']) AS loan_state
    FROM (SELECT DISTINCT book FROM open_loans)
), observed AS (
    SELECT book, from_state AS loan_state, to_state,
        sum(loans) / sum(sum(loans)) OVER (PARTITION BY book, from_state) AS chance
    FROM roll_rate_matrix
    GROUP BY book, from_state, to_state
), chances AS (
    FROM observed
    UNION ALL
    SELECT book, loan_state, loan_state, if((book, loan_state) IN (SELECT (book, loan_state) FROM observed), 0, 1)
    FROM states
), projection (book, months_ahead, loan_state, expected_loans) AS (
    SELECT book, 0, loan_state, CAST(count(loan_id) AS DOUBLE)
    FROM states LEFT JOIN open_loans USING (book, loan_state)
    GROUP BY book, loan_state
    UNION ALL
    SELECT book, months_ahead + 1, to_state, sum(expected_loans * chance)
    FROM projection JOIN chances USING (book, loan_state)
    WHERE months_ahead < 24
    GROUP BY book, months_ahead, to_state
)
FROM projection
