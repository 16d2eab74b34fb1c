WITH left_rows (join_name, has_null_key, matches) AS (
    SELECT 'duplicate_flag', application_number IS NULL,
        (SELECT count(*) FROM duplicate_flags AS r WHERE r.application_number = l.application_number)
    FROM applications AS l
    UNION ALL
    SELECT 'snapshot_loan', book IS NULL OR loan_id IS NULL,
        (SELECT count(*) FROM applications AS r WHERE lms = 'LP' AND r.book = l.book AND loan_num = loan_id)
    FROM loan_snapshots AS l
    UNION ALL
    SELECT 'draw_loan', loan_id IS NULL,
        (SELECT count(*) FROM applications WHERE book = 'main' AND loan_num = loan_id)
    FROM draws
    UNION ALL
    SELECT 'draw_transaction', loan_transaction_id IS NULL,
        (SELECT count(*) FROM loan_transactions WHERE transaction_id = loan_transaction_id)
    FROM draws
    UNION ALL
    SELECT 'successor', retention_lms IS NULL OR retention_loan_num IS NULL, (
        SELECT count(*) FROM applications AS r
        WHERE book = 'main' AND r.lms = retention_lms AND r.loan_num = retention_loan_num
    )
    FROM retention_links
    UNION ALL
    SELECT 'lead_underwriting', lead_id IS NULL,
        (SELECT count(*) FROM lead_records AS r WHERE record_type = 'underwriting' AND r.lead_id = l.lead_id)
    FROM leads AS l
), joins (join_name) AS (
    VALUES ('duplicate_flag'), ('snapshot_loan'), ('draw_loan'), ('draw_transaction'), ('successor'),
        ('lead_underwriting')
)
SELECT join_name, count(matches) AS left_rows,
    count(*) FILTER (has_null_key) AS null_key_rows,
    count(*) FILTER (matches = 0 AND NOT has_null_key) AS unmatched_rows,
    count(*) FILTER (matches = 1) AS single_match_rows,
    count(*) FILTER (matches > 1) AS multi_match_rows,
    coalesce(sum(matches), 0) AS joined_rows, coalesce(max(matches), 0) AS max_matches
FROM joins LEFT JOIN left_rows USING (join_name)
GROUP BY ALL
