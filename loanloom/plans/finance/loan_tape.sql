-- uses: corrected_snapshots
WITH loans AS (
    SELECT book, lms, loan_num, application_number, state_code, loan_funded_date, loan_actual_amount,
        loan_term_in_days, payment_amount, effective_apr
    FROM applications
    WHERE loan_funded = 1 AND loan_funded_date <= DATE '2020-02-29' AND lms IS NOT NULL AND loan_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY book, lms, loan_num ORDER BY application_number) = 1
), statuses AS (
    SELECT book, 'LP' AS lms, loan_id AS loan_num, snapshot_date, loan_status_id, loan_sub_status_id, days_past_due,
        principal_balance
    FROM corrected_snapshots WHERE snapshot_date <= DATE '2020-02-29'
), latest AS (
    FROM statuses QUALIFY row_number() OVER (PARTITION BY book, loan_num ORDER BY snapshot_date DESC) = 1
), loan_months AS (
    SELECT book, lms, loan_num, last_day(DATE '2020-02-01' - to_months(unnest(range(24))::INT)) AS snapshot_date
    FROM loans
), histories AS (
    SELECT book, lms, loan_num,
        string_agg(if(days_past_due IS NULL, '-', least(greatest(ceil(days_past_due / 30), 0), 9)::INT::VARCHAR), ''
            ORDER BY snapshot_date DESC) AS delinquency_history
    FROM loan_months LEFT JOIN statuses USING (book, lms, loan_num, snapshot_date) GROUP BY ALL
), payments AS (
    SELECT 'main' AS book, 'LP' AS lms, loan_id AS loan_num, sum(amount) AS total_paid,
        max(transaction_date) FILTER (amount > 0) AS last_payment_date
    FROM loan_transactions WHERE transaction_type = 'payment' AND transaction_date <= DATE '2020-02-29' GROUP BY ALL
)
FROM loans
LEFT JOIN latest USING (book, lms, loan_num)
JOIN histories USING (book, lms, loan_num)
LEFT JOIN payments USING (book, lms, loan_num)
