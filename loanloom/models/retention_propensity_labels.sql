-- The payoffs that the retention model scores, with their labels.
SELECT application_number, CAST(EXISTS (
    FROM retention_links AS link
    JOIN applications AS later ON later.lms = retention_lms AND later.loan_num = retention_loan_num
    WHERE link.lms = paid.lms AND link.loan_num = paid.loan_num
        AND later.book = 'main' AND later.loan_funded = 1 AND later.refinance_loan_flag = 0
        AND later.loan_funded_date < paid.loan_paid_off_date + 90
) AS INTEGER) AS label
FROM applications AS paid
WHERE book = 'main' AND loan_funded = 1 AND refinance_payoff_flag = 0
    AND loan_paid_off_date BETWEEN DATE '2019-07-01' AND DATE '2019-12-31'
