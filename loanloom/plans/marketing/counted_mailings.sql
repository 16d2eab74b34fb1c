-- Mailings of real campaigns with their cohort columns, and the day from which a report counts them.
SELECT book, mailed,
    CASE
        WHEN book = 'second' THEN 'Core'
        WHEN state_code = 'CA' THEN 'Plus'
        WHEN state_code IN ('KS', 'TN') THEN 'LOC'
        WHEN state_code IS NOT NULL THEN 'Core'
    END AS product,
    -- Campaigns that are booked to a fixed month.
    CASE
        WHEN campaign IN ('EXP-41', 'TU-42') THEN DATE '2016-12-31'
        WHEN book = 'main' AND campaign IN ('EXP-90', 'TU-90', 'FT-90') THEN DATE '2019-01-31'
        ELSE last_day(offer_date + 9)
    END AS app_month,
    if(state_code IS NULL OR state_code IN ('OH', 'TX') OR (book = 'main' AND state_code = 'VA'), state_code, 'Non-CSO')
        AS state_adj,
    offer_date + if(book = 'main' AND product <> 'Plus', 9, 0) AS counts_from
FROM mailings
WHERE NOT starts_with(campaign, 'DarwillTest') AND product IS NOT NULL
    AND offer_date IN (SELECT calendar_date FROM business_calendar)
