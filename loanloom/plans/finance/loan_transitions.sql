-- Each open loan's move from one month end to the very next.
-- uses: month_end_states
SELECT book, loan_id, earlier.month_end AS began, later.month_end AS ended,
    earlier.loan_state AS from_state, later.loan_state AS to_state,
    earlier.principal_balance AS opening, later.principal_balance AS closing
FROM month_end_states AS earlier JOIN month_end_states AS later USING (book, loan_id)
WHERE earlier.is_open AND later.month_end = last_day(earlier.month_end + 1)
