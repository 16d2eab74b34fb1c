-- uses: seasoning_cutoff
SELECT application_number, loan_num,
    if(
        (first_payment_default = 0 AND first_payment_date <= (FROM seasoning_cutoff))
        OR fourth.amount_paid_to_period >= payment_amount,
        0, 1
    ) AS fpd_90
FROM applications
JOIN loan_snapshots AS day_90
    ON day_90.book = applications.book AND day_90.loan_id = loan_num AND snapshot_date = first_payment_date + 90
JOIN installments AS opening ON opening.loan_id = loan_num AND opening.installment_number = 1
JOIN installments AS fourth ON fourth.loan_id = loan_num AND fourth.installment_number = 4
WHERE applications.book = 'second' AND loan_num > 0
