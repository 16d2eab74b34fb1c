-- uses: origination_events outcome_events receivable_events draw_events mailing_volume
WITH entries AS (
    SELECT 'origination' AS event_type, * FROM origination_events
    UNION ALL BY NAME FROM outcome_events
    UNION ALL BY NAME SELECT 'receivable' AS event_type, * FROM receivable_events
    UNION ALL BY NAME SELECT 'draw' AS event_type, * FROM draw_events
    UNION ALL BY NAME
    SELECT 'mail' AS event_type, 'New' AS cust_type, 'Base Loan' AS loan_type, 'DM' AS source, *
    FROM mailing_volume WHERE book = 'main'
)
SELECT event_type, application_number, lms, loan_num, app_month, funding_month, draw_month,
    cust_type, product, loan_type, state_adj, source, trans_month,
    if(event_type = 'mail', total_letters, 0) AS total_letters,
    if(event_type = 'origination', total_apps, 0) AS total_apps,
    if(event_type = 'origination', total_loans, 0) AS total_loans,
    if(event_type = 'origination', total_amount_funded, 0) AS total_amount_funded,
    if(event_type = 'draw', subsequent_draws, 0) AS subsequent_draws,
    if(event_type = 'origination', total_line_approved, 0) AS total_line_approved,
    if(event_type = 'origination', total_apr, 0) AS total_apr,
    if(event_type = 'origination', total_loan_term, 0) AS total_loan_term,
    if(event_type = 'origination', total_pmt, 0) AS total_pmt,
    if(event_type = 'origination', total_npv, 0) AS total_npv,
    if(event_type = 'origination', total_fpd_count, 0) AS total_fpd_count,
    CAST(event_type = 'payoff' AS BIGINT) AS total_paid_off,
    CAST(event_type = 'charge_off' AS BIGINT) AS total_charge_off,
    CAST(event_type = 'refi' AS BIGINT) AS total_refi,
    if(event_type = 'receivable', total_current_principal, 0) AS total_current_principal,
    if(event_type = 'receivable', total_30dpd_principal, 0) AS total_30dpd_principal,
    if(event_type = 'receivable', total_60dpd_principal, 0) AS total_60dpd_principal,
    if(event_type = 'receivable', total_principal, 0) AS total_principal
FROM entries
