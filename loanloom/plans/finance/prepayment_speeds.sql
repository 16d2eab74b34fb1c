-- uses: loan_transitions
WITH RECURSIVE loans AS (
    SELECT book, loan_num AS loan_id, loan_funded_date AS funded, first_payment_date AS first_due,
        loan_funded_date + loan_term_in_days AS maturity, loan_number_of_payments AS n,
        (loan_actual_amount::DECIMAL(38, 2) * 100)::HUGEINT AS lent,
        (payment_amount::DECIMAL(38, 2) * 100)::HUGEINT AS payment, (effective_apr * 10000)::HUGEINT AS rate
    FROM applications
    WHERE loan_funded = 1 AND lms = 'LP' AND (book = 'main' AND state_code IN ('KS', 'TN')) IS NOT TRUE
        AND lent > 0 AND payment > 0 AND n > 0 AND rate >= 0 AND first_due > funded AND first_due <= maturity
    QUALIFY row_number() OVER (PARTITION BY book, loan_num ORDER BY application_number) = 1
), schedule AS (
    SELECT book, loan_id, 0 AS paid, funded AS due, lent AS balance FROM loans
    UNION ALL
    SELECT book, loan_id, paid + 1, first_due + (paid * (maturity - first_due) // greatest(n - 1, 1))::INT AS next_due,
        if(paid + 1 = n, 0,
            balance - least(balance, greatest(0, payment - (balance * rate * (next_due - due) + 1825000) // 3650000)))
    FROM schedule JOIN loans USING (book, loan_id) WHERE paid < n
), months AS (
    SELECT book, loan_id, last_day(funded) AS funding_month, ended AS month_end,
        (opening::DECIMAL(38, 2) * 100)::HUGEINT AS owed, (closing::DECIMAL(38, 2) * 100)::HUGEINT AS left_over,
        min(if(due <= began, balance, lent)) AS earlier, min(if(due <= ended, balance, lent)) AS later
    FROM loan_transitions JOIN loans USING (book, loan_id) JOIN schedule USING (book, loan_id)
    WHERE from_state = 'current' AND to_state <> 'charged_off' AND opening > 0 AND closing IS NOT NULL
    GROUP BY ALL
), amounts AS (
    SELECT *, (2 * owed * later + earlier) // (2 * earlier) AS expected FROM months WHERE earlier > 0
)
SELECT book, funding_month, month_end, count(*) AS loans,
    (sum(expected) * 0.01)::DECIMAL(38, 2) AS expected_principal,
    (sum(least(greatest(expected - left_over, 0), expected)) * 0.01)::DECIMAL(38, 2) AS prepaid_principal,
    prepaid_principal / nullif(expected_principal, 0) AS monthly_rate, 1 - pow(1 - monthly_rate, 12) AS annual_rate
FROM amounts GROUP BY book, funding_month, month_end
