-- uses: loan_base business_days
WITH waits AS (
    SELECT last_day(application_date) AS app_month, product,
        if(
            application_date <= funding_date
                AND application_date IN (SELECT calendar_date FROM business_calendar)
                AND funding_date IN (SELECT calendar_date FROM business_calendar),
            (SELECT count(*) FROM business_days WHERE business_day > application_date AND business_day <= funding_date),
            NULL
        ) AS waited
    FROM loan_base WHERE funding_date IS NOT NULL
)
SELECT app_month, product, count(*) AS loans,
    count(*) FILTER (waited = 0) AS same_day,
    count(*) FILTER (waited = 1) AS next_day,
    count(*) FILTER (waited > 1) AS later,
    count(*) FILTER (waited IS NULL) AS unmeasured,
    avg(waited) AS average_business_days
FROM waits
GROUP BY ALL
