-- uses: lead_master
WITH bought AS (
    SELECT lead_created_month, lead_provider, price_point, lead_id,
        coalesce(max(purchase_price), 0) AS price,
        max(if(loan_funded = 1, 1, 0)) AS funded,
        coalesce(max(loan_expected_npv_adjusted) FILTER (loan_funded = 1), 0) AS worth
    FROM lead_master WHERE purchased = 1
    GROUP BY ALL
)
SELECT lead_created_month, lead_provider, price_point, count(*) AS leads_bought, sum(funded) AS loans,
    sum(price) AS spend, sum(worth) AS expected_npv,
    spend / nullif(loans, 0) AS cost_per_loan, expected_npv - spend AS npv_after_spend
FROM bought
GROUP BY 1, 2, 3
