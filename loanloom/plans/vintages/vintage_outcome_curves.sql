-- uses: origination_events outcome_events
WITH months AS (
    SELECT product, funding_month, count(*) AS loans,
        CAST(unnest(range(date_diff('month', funding_month, DATE '2020-02-29') + 1)) + 1 AS INTEGER) AS month_on_book
    FROM origination_events WHERE funding_month <= DATE '2020-02-29'
    GROUP BY product, funding_month
)
SELECT product, funding_month, month_on_book, loans,
    count(*) FILTER (event_type = 'payoff' AND trans_month <= month_on_book) AS cum_paid_off,
    count(*) FILTER (event_type = 'charge_off' AND trans_month <= month_on_book) AS cum_charge_off,
    count(*) FILTER (event_type = 'refi' AND trans_month <= month_on_book) AS cum_refi,
    cum_paid_off / loans AS paid_off_rate, cum_charge_off / loans AS charge_off_rate, cum_refi / loans AS refi_rate
FROM months LEFT JOIN (FROM outcome_events WHERE event_date <= DATE '2020-02-29') USING (product, funding_month)
GROUP BY 1, 2, 3, 4
