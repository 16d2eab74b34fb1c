WITH tested AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id) > 1 AS is_repeat,
        (loan_status_text IN ('Pending', 'Active', 'Closed')) IS TRUE AND days_past_due IS NOT NULL
            AND principal_balance IS NOT NULL AND loan_sub_status_id IS NOT NULL AS is_sound
    FROM loan_snapshots
), classed AS (
    SELECT *, CASE
        WHEN is_repeat THEN 'repeated'
        WHEN NOT is_sound THEN 'quarantined'
        WHEN snapshot_id < max(snapshot_id) FILTER (is_sound) OVER (PARTITION BY book, loan_id, snapshot_date)
            THEN 'superseded'
        ELSE 'stored'
    END AS fate
    FROM tested
)
SELECT book, snapshot_date, count(*) AS rows_in,
    count(*) FILTER (fate = 'repeated') AS rows_repeated,
    count(*) FILTER (fate = 'quarantined') AS rows_quarantined,
    count(*) FILTER (fate = 'superseded') AS rows_superseded,
    count(*) FILTER (fate = 'stored') AS rows_stored,
    sum(if(fate = 'stored', principal_balance, 0)) AS stored_principal
FROM classed
GROUP BY ALL
