-- uses: event_ledger
WITH entries AS (
    SELECT * EXCLUDE (total_line_approved, total_refi, total_60dpd_principal, total_principal)
    FROM event_ledger WHERE product = 'Plus'
)
SELECT app_month, funding_month, cust_type, product, state_adj, source, trans_month, sum(COLUMNS('^total_'))
FROM entries
GROUP BY ALL
