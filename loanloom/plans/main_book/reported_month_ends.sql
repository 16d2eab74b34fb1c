SELECT calendar_date AS month_end
FROM business_calendar
WHERE day(calendar_date + 1) = 1 AND calendar_date BETWEEN DATE '2014-12-31' AND DATE '2020-02-29'
