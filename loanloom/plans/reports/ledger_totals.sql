-- Every ledger measure by all cohort keys, with the lead funnel on each month's anchor row.
-- uses: event_ledger lead_funnel
WITH cohorts AS (
    SELECT app_month, funding_month, draw_month, cust_type, product, loan_type, state_adj, source, trans_month,
        sum(COLUMNS('^total_|^subsequent_draws$'))
    FROM event_ledger
    GROUP BY ALL
)
FROM cohorts LEFT JOIN lead_funnel
    ON lead_created_month = app_month AND lead_created_month = funding_month
    AND (cust_type, loan_type, state_adj, source, trans_month) = ('New', 'base loan', 'Non-CSO', 'Lead', 1)
