-- uses: reported_month_ends
WITH buckets AS (
    SELECT book, snapshot_date,
        CAST(if(days_past_due >= 0, least(ceil(days_past_due / 30) * 30, 330), NULL) AS INTEGER) AS aging_bucket,
        count(*) AS snapshot_count, coalesce(sum(principal_balance), 0) AS principal
    FROM loan_snapshots
    WHERE snapshot_date IN (FROM reported_month_ends)
        AND loan_status_text IN ('Active', 'Closed') AND loan_sub_status_id NOT IN (36, 39)
    GROUP BY ALL
)
SELECT *, principal / nullif(sum(principal) OVER (PARTITION BY book, snapshot_date), 0) AS principal_share
FROM buckets
