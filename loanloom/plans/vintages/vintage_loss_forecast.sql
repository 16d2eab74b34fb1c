-- uses: loan_base
WITH loans AS (
    SELECT product, last_day(funding_date) AS funding_month, coalesce(loan_amount, 0) AS amount,
        CAST(date_diff('month', funding_date, DATE '2020-02-29') AS INTEGER) AS age_months,
        if(charge_off_date < funding_date, 0, date_diff('month', funding_date, charge_off_date)) AS loss_month
    FROM loan_base WHERE funding_date <= DATE '2020-02-29'
), rates AS (
    SELECT product, step, sum(amount) FILTER (loss_month = step) / nullif(sum(amount), 0) AS rate
    FROM loans JOIN range(25) AS _ (step) ON step <= age_months
    GROUP BY ALL
), vintages AS (
    SELECT product, funding_month, age_months, sum(amount) AS amount_funded,
        sum(if(loss_month <= least(age_months, 24), amount, 0)) AS observed_loss
    FROM loans
    GROUP BY ALL
)
SELECT *, observed_loss + amount_funded * (
    SELECT coalesce(sum(rate), 0) FROM rates WHERE rates.product = vintages.product AND step > age_months
) AS projected_loss
FROM vintages
