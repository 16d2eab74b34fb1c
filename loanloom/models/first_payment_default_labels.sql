-- The loans that the first-payment default model scores, with their labels.
SELECT application_number, first_payment_default AS label
FROM applications
WHERE book = 'main' AND loan_funded = 1 AND first_payment_default IN (0, 1) AND loan_funded_date >= DATE '2019-07-01'
