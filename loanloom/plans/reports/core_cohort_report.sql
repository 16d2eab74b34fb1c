-- uses: ledger_totals
SELECT * EXCLUDE (draw_month, subsequent_draws, total_line_approved) FROM ledger_totals WHERE product = 'Core'
