-- uses: origination_events
SELECT app_month, CAST(grouping(product, cust_type, source) AS INTEGER) AS subtotal_level, product, cust_type, source,
    coalesce(sum(total_apps), 0) AS apps, coalesce(sum(total_loans), 0) AS loans,
    coalesce(sum(total_amount_funded), 0) AS amount_funded,
    loans / nullif(apps, 0) AS funding_rate,
    amount_funded / nullif(loans, 0) AS average_amount,
    coalesce(sum(total_loan_term), 0) / nullif(loans, 0) AS average_term_months,
    coalesce(sum(total_npv), 0) / nullif(loans, 0) AS npv_per_loan,
    coalesce(sum(total_apr), 0) / nullif(amount_funded, 0) AS weighted_apr,
    coalesce(sum(total_fpd_count), 0) / nullif(amount_funded, 0) AS fpd_rate
FROM origination_events
GROUP BY app_month, CUBE (product, cust_type, source)
