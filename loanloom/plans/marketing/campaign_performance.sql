WITH sent AS (
    SELECT book, campaign, sum(mailed) AS mailed, min(offer_date) AS first_offer_date FROM mailings GROUP BY ALL
), answered AS (
    SELECT book, latest_campaign AS campaign, count(*) AS answers,
        count(*) FILTER (loan_funded = 1) AS funded,
        sum(loan_actual_amount) FILTER (loan_funded = 1) AS amount,
        count(*) FILTER (loan_funded = 1 AND first_payment_default = 1) AS defaulted,
        quantile_disc(CAST(applicant_transaction_datetime AS DATE), 0.5) AS median_application_date
    FROM applications
    GROUP BY ALL
)
SELECT book, campaign, coalesce(mailed, 0) AS letters, first_offer_date,
    coalesce(answers, 0) AS apps, coalesce(funded, 0) AS loans, coalesce(amount, 0) AS amount_funded,
    coalesce(defaulted, 0) AS first_payment_defaults,
    if(letters > 0, apps / letters, NULL) AS response_rate, median_application_date
FROM sent FULL JOIN answered USING (book, campaign)
WHERE NOT starts_with(campaign, 'DarwillTest')
