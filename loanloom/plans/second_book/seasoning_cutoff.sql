-- The fifth business day before the clock.
-- uses: business_days
SELECT list(business_day ORDER BY business_day DESC)[5] AS cutoff
FROM business_days
WHERE business_day < DATE '2020-03-15'
