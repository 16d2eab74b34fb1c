-- uses: lead_master
SELECT lead_created_month, count(*) AS valid_looks, sum(purchased) AS purchased,
    sum(loan_funded) AS funded_count, sum(first_payment_due) AS loans_due
FROM lead_master
WHERE credit_report_pulled = 1
GROUP BY ALL
