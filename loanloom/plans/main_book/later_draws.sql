-- Current, completed draws that are not a line's first.
SELECT loan_id AS loan_num, last_day(draw_effective_date) AS draw_month, draw_amount
FROM draws
WHERE draw_status_id = 2 AND draw_effective_date IS NOT NULL
    AND loan_transaction_id IN (SELECT transaction_id FROM loan_transactions WHERE transaction_type <> 'origination')
    AND effective IS NOT NULL AND asserted IS NOT NULL
    AND coalesce(greatest(effective.lower, asserted.lower) <= TIMESTAMP '2020-03-15', true)
    AND coalesce(least(effective.upper, asserted.upper) > TIMESTAMP '2020-03-15', true)
