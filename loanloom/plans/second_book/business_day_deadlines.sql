-- uses: business_days seasoning_cutoff
WITH shifted AS (
    SELECT calendar_date AS first_payment_date,
        (SELECT max(business_day, 5)[5] FROM business_days WHERE business_day < calendar_date) AS five_days_before,
        (SELECT min(business_day, 5)[5] FROM business_days WHERE business_day > calendar_date) AS five_days_after
    FROM business_calendar
)
SELECT application_number, first_payment_date, five_days_before, five_days_after,
    (first_payment_date <= (FROM seasoning_cutoff)) IS TRUE AS is_seasoned
FROM applications LEFT JOIN shifted USING (first_payment_date)
WHERE first_payment_date IS NOT NULL
