-- uses: screened_applications
SELECT book, last_day(application_date) AS app_month,
    if(loan_funded = 1, last_day(loan_funded_date), NULL) AS funding_month,
    coalesce(sum(applied), 0) AS total_apps,
    count(*) FILTER (loan_funded = 1) AS total_loans,
    coalesce(sum(loan_actual_amount) FILTER (loan_funded = 1), 0) AS total_amount_funded,
    coalesce(sum(loan_actual_amount) FILTER (loan_funded = 1 AND first_payment_default = 1), 0) AS total_fpd_amount
FROM screened_applications
WHERE application_date IS NOT NULL
GROUP BY ALL
