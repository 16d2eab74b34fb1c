-- uses: counted_mailings
SELECT book, app_month, product, state_adj, sum(mailed) AS total_letters
FROM counted_mailings
WHERE counts_from <= CASE book WHEN 'main' THEN DATE '2020-02-29' WHEN 'second' THEN DATE '2020-01-31' END
GROUP BY ALL
