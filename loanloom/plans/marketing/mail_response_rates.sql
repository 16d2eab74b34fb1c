-- uses: mailing_volume origination_events
WITH responses AS (
    SELECT app_month, product, state_adj,
        sum(total_apps) AS total_apps, sum(total_loans) AS total_loans, sum(total_amount_funded) AS amount
    FROM origination_events WHERE cust_type = 'New' AND source = 'DM'
    GROUP BY ALL
)
SELECT app_month, product, state_adj,
    coalesce(total_letters, 0) AS letters, coalesce(total_apps, 0) AS apps,
    coalesce(total_loans, 0) AS loans, coalesce(amount, 0) AS amount_funded,
    if(letters > 0, apps / letters, NULL) AS response_rate,
    if(apps > 0, loans / apps, NULL) AS funding_rate,
    if(letters > 0, amount_funded / letters, NULL) AS funded_per_letter
FROM (FROM mailing_volume WHERE book = 'main') FULL JOIN responses USING (app_month, product, state_adj)
