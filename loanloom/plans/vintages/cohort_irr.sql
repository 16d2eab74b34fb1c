-- Bisects on the logarithm of 1 + rate.
-- uses: cohort_cash_flows
WITH RECURSIVE vintages AS (
    SELECT funding_month, sum(disbursed) AS total_disbursed, sum(collected) AS total_collected,
        min(month_index) FILTER (net_cash <> 0) AS first_flow,
        min(month_index) FILTER (cum_net_cash > 0) AS first_positive,
        arg_max(cum_net_cash, month_index) > 0
            AND max(month_index) FILTER (cum_net_cash < 0) < first_positive AS paid_back
    FROM cohort_cash_flows
    GROUP BY funding_month
), search (funding_month, first_flow, step, growth) AS (
    SELECT funding_month, first_flow, 0, CAST(32 AS DOUBLE) FROM vintages WHERE paid_back
    UNION ALL
    SELECT funding_month, first_flow, step + 1,
        growth + sign(sum(net_cash * exp(growth * (first_flow - month_index)))) * 16 / 2 ** step
    FROM search JOIN cohort_cash_flows USING (funding_month)
    WHERE step < 70 AND net_cash <> 0
    GROUP BY funding_month, first_flow, step, growth
)
SELECT funding_month, total_disbursed, total_collected,
    if(paid_back, first_positive, NULL) AS payback_month, exp(growth) - 1 AS monthly_irr
FROM vintages LEFT JOIN (FROM search WHERE step = 70) USING (funding_month)
