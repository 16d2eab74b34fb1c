-- uses: corrected_snapshots
WITH standing AS (
    FROM (SELECT *, snapshot_date + CAST(unnest(range(31)) AS INTEGER) AS balance_date FROM corrected_snapshots)
    WHERE balance_date <= (SELECT max(snapshot_date) FROM loan_snapshots)
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY book, loan_id, balance_date)
)
SELECT book, balance_date, count(*) AS open_loans, coalesce(sum(principal_balance), 0) AS principal,
    coalesce(sum(principal_balance) FILTER (days_past_due > 0), 0) AS past_due_principal
FROM standing
WHERE loan_status_id = 4
GROUP BY ALL
