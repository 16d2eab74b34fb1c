-- uses: month_end_states loan_transitions
WITH RECURSIVE balances AS (
    SELECT book, month_end, loan_state, sum(greatest(principal_balance, 0)) AS balance
    FROM month_end_states WHERE is_open GROUP BY ALL
), months AS (
    SELECT book, last_day(unnest(generate_series(
        date_trunc('month', min(month_end)), DATE '2020-02-01', INTERVAL 1 MONTH))) AS month_end
    FROM balances GROUP BY book
), moved AS (
    SELECT *, greatest(opening, 0) AS balance, least(greatest(opening, 0), greatest(closing, 0)) AS carried
    FROM loan_transitions
), rates AS (
    SELECT book, month_end, from_state, to_state,
        sum(carried) / nullif(sum(sum(balance)) OVER (PARTITION BY book, month_end, from_state), 0) AS rate
    FROM months JOIN moved USING (book) WHERE date_diff('month', ended, month_end) BETWEEN 0 AND 11
    GROUP BY book, month_end, from_state, to_state
), rolled AS (
    SELECT book, month_end, loan_state, 0 AS step, balance::DOUBLE AS balance FROM balances
    UNION ALL
    SELECT book, month_end, to_state, step + 1, sum(balance * rate)
    FROM rolled JOIN rates USING (book, month_end) WHERE loan_state = from_state AND step < 24 GROUP BY ALL
), figures AS (
    SELECT book, month_end,
        (SELECT coalesce(sum(balance), 0) FROM balances AS b WHERE b.book = m.book AND b.month_end = m.month_end)
            AS open_principal,
        (SELECT coalesce(sum(balance), 0) FROM rolled AS r
            WHERE r.book = m.book AND r.month_end = m.month_end AND loan_state = 'charged_off') AS allowance,
        (SELECT coalesce(sum(carried), 0) FROM moved
            WHERE moved.book = m.book AND ended = m.month_end AND to_state = 'charged_off') AS charged_off_principal
    FROM months AS m
)
SELECT *,
    allowance - lag(allowance, 1, 0) OVER (PARTITION BY book ORDER BY month_end) + charged_off_principal AS provision
FROM figures
