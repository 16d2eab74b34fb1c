WITH merged AS (
    SELECT loan_id, installment_number, min(due_date) AS due_on,
        coalesce(max(amount_due), 0) AS due, coalesce(max(amount_paid_to_period), 0) AS paid_so_far
    FROM installments
    GROUP BY ALL
), running AS (
    SELECT *, last_day(min(due_on) OVER (PARTITION BY loan_id)) AS first_due_month,
        sum(due) OVER (PARTITION BY loan_id ORDER BY installment_number) AS due_so_far
    FROM merged
)
SELECT first_due_month, installment_number, count(*) AS loans,
    sum(due_so_far) AS scheduled, sum(paid_so_far) AS paid,
    count(*) FILTER (paid_so_far < due_so_far) AS loans_behind,
    paid / nullif(scheduled, 0) AS collection_rate
FROM running
WHERE due_on <= DATE '2020-01-31'
GROUP BY 1, 2
