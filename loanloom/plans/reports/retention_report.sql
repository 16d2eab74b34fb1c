-- uses: retention_pairs
SELECT last_day(paid_off_date) AS paid_month, cust_type,
    CAST(trunc(retention_days / 30) + 1 AS INTEGER) AS retention_month,
    count(*) AS total_paid_off, sum(retention_count) AS total_retention,
    CAST(date_diff('month', paid_off_date, DATE '2020-02-29') + 1 AS INTEGER) AS max_month
FROM retention_pairs
GROUP BY ALL
