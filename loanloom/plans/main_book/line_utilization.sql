-- uses: later_draws
WITH monthly AS (
    SELECT application_number, draw_month, loan_num, loan_approved_amount AS line_amount, loan_actual_amount,
        count(*) AS draw_count, coalesce(sum(draw_amount), 0) AS drawn
    FROM applications JOIN later_draws USING (loan_num)
    WHERE book = 'main' AND lms = 'LP' AND loan_funded = 1 AND state_code IN ('KS', 'TN')
    GROUP BY ALL
)
SELECT * EXCLUDE (loan_actual_amount),
    coalesce(loan_actual_amount, 0)
        + sum(drawn) OVER (PARTITION BY application_number ORDER BY draw_month) AS cum_drawn,
    if(line_amount > 0, cum_drawn / line_amount, NULL) AS utilization
FROM monthly
