-- uses: aged_balances
SELECT product, last_day(funding_date) AS funding_month, snapshot_date, sum(COLUMNS('principal$'))
FROM aged_balances
GROUP BY ALL
