-- uses: monthly_run_entries
SELECT report_date, product, app_month, funding_month, sum(COLUMNS('^total_|^subsequent_draws$'))
FROM monthly_run_entries
GROUP BY ALL
