-- uses: retention_report
WITH months AS (
    SELECT *, CAST(unnest(range(1, max_month + 1)) AS INTEGER) AS months_since_payoff,
        if(retention_month < 1, 1, retention_month) AS return_month
    FROM retention_report
)
SELECT paid_month, cust_type, months_since_payoff, sum(total_paid_off) AS cohort_size,
    sum(if(return_month = months_since_payoff, total_retention, 0)) AS returned,
    sum(if(return_month <= months_since_payoff, total_retention, 0)) AS cum_returned,
    cum_returned / cohort_size AS retention_rate
FROM months
GROUP BY 1, 2, 3
