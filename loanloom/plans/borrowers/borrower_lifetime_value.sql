-- uses: borrower_chains
WITH funded AS (
    FROM applications
    WHERE book = 'main' AND loan_funded = 1
        AND loan_funded_date IS NOT NULL AND lms IS NOT NULL AND loan_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lms, loan_num ORDER BY application_number) = 1
), people AS (
    SELECT last_day(min(loan_funded_date)) AS acquisition_month,
        first(customer_type ORDER BY loan_funded_date, application_number) AS customer_type,
        count(*) AS taken, count(loan_charge_off_date) AS lost,
        sum(loan_actual_amount) AS amount, sum(loan_expected_roi_adjusted) AS worth
    FROM funded LEFT JOIN borrower_chains USING (lms, loan_num)
    GROUP BY coalesce(chain_lms, lms), coalesce(chain_loan_num, loan_num)
)
SELECT acquisition_month, customer_type, count(*) AS borrowers,
    count(*) FILTER (taken > 1) AS repeat_borrowers, count(*) FILTER (lost > 0) AS charged_off_borrowers,
    sum(taken) AS loans, coalesce(sum(amount), 0) AS amount_funded, coalesce(sum(worth), 0) AS expected_value,
    expected_value / borrowers AS value_per_borrower
FROM people
GROUP BY 1, 2
