-- uses: first_payment_default_90
SELECT last_day(first_payment_date) AS first_payment_month, channel, count(*) AS defaults,
    count(*) FILTER (verdict = 0) AS cured,
    count(*) FILTER (verdict = 1) AS still_defaulted,
    count(*) FILTER (verdict IS NULL) AS undecided,
    coalesce(sum(loan_actual_amount) FILTER (verdict = 1), 0) AS still_defaulted_amount,
    cured / nullif(count(verdict), 0) AS cure_rate
FROM applications
LEFT JOIN (SELECT application_number, max(fpd_90) AS verdict FROM first_payment_default_90 GROUP BY ALL)
    USING (application_number)
WHERE book = 'second' AND loan_funded = 1 AND first_payment_default = 1 AND first_payment_date IS NOT NULL
GROUP BY 1, 2
