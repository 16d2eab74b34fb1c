-- uses: ledger_totals
SELECT * RENAME (total_amount_funded AS total_initial_draws_funded) FROM ledger_totals WHERE product = 'LOC'
