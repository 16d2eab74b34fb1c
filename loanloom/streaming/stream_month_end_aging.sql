-- uses: corrected_snapshots
SELECT book, snapshot_date, CAST(least(ceil(days_past_due / 30) * 30, 330) AS INTEGER) AS aging_bucket,
    count(*) AS loans, coalesce(sum(principal_balance), 0) AS principal
FROM corrected_snapshots
WHERE day(snapshot_date + 1) = 1 AND days_past_due >= 0
    AND loan_status_text IN ('Active', 'Closed') AND loan_sub_status_id NOT IN (36, 39)
GROUP BY ALL
