-- uses: origination_events receivable_events
WITH owed AS (
    SELECT product, funding_month, trans_month, coalesce(sum(total_principal), 0) AS principal,
        sum(coalesce(total_30dpd_principal, 0) + coalesce(total_60dpd_principal, 0)) AS past_due_principal
    FROM receivable_events
    GROUP BY ALL
), funded AS (
    SELECT product, funding_month, coalesce(sum(total_amount_funded), 0) AS amount_funded
    FROM origination_events WHERE lms = 'LP'
    GROUP BY ALL
), month_before AS (
    SELECT product, funding_month, trans_month + 1 AS trans_month, principal AS earlier_principal FROM owed
)
SELECT product, funding_month, trans_month, amount_funded, principal, past_due_principal,
    principal / nullif(amount_funded, 0) AS outstanding_share,
    past_due_principal / nullif(principal, 0) AS past_due_share,
    principal - earlier_principal AS principal_change
FROM owed
JOIN funded USING (product, funding_month)
LEFT JOIN month_before USING (product, funding_month, trans_month)
