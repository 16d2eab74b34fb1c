WITH funded AS (
    SELECT book, loan_num, min(loan_funded_date) AS funded_on, unnest([90, 180, 360]) AS horizon_days
    FROM applications
    WHERE lms = 'LP' AND loan_funded = 1 AND loan_num IS NOT NULL
    GROUP BY book, loan_num
), seasoned AS (
    SELECT *, (
        SELECT max(days_past_due) FROM loan_snapshots
        WHERE loan_snapshots.book = funded.book AND loan_id = loan_num
            AND snapshot_date BETWEEN funded_on AND funded_on + horizon_days
    ) AS worst
    FROM funded WHERE funded_on + horizon_days <= DATE '2020-02-29'
)
SELECT book, last_day(funded_on) AS funding_month, horizon_days, count(*) AS loans,
    count(*) FILTER (worst > 30) AS ever_30, count(*) FILTER (worst > 60) AS ever_60,
    ever_30 / loans AS ever_30_rate, ever_60 / loans AS ever_60_rate
FROM seasoned
GROUP BY 1, 2, 3
