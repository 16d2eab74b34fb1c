-- The ledger entries that each of the last twelve monthly runs counts, under that run's `report_date`.
-- uses: loan_base outcome_events aged_balances later_draws counted_mailings
WITH runs AS (
    SELECT last_day(DATE '2020-02-29' - to_months(CAST(back AS INTEGER))) AS report_date FROM range(12) AS _ (back)
), loans AS (
    SELECT *, last_day(application_date) AS app_month, last_day(funding_date) AS funding_month
    FROM runs JOIN loan_base ON application_date <= report_date
), entries AS (
    SELECT 'origination' AS event_type, if(funding_date IS NULL, NULL, 1) AS trans_month, * FROM loans
    UNION ALL BY NAME
    FROM runs JOIN outcome_events ON app_month <= report_date
    UNION ALL BY NAME
    SELECT 'receivable' AS event_type, *,
        last_day(application_date) AS app_month, last_day(funding_date) AS funding_month,
        age(snapshot_date, funding_date) AS elapsed,
        CAST(12 * year(elapsed) + month(elapsed) + 1 AS INTEGER) AS trans_month
    FROM runs JOIN aged_balances ON application_date <= report_date AND snapshot_date <= report_date
    UNION ALL BY NAME
    SELECT 'draw' AS event_type, report_date, 'LOC' AS product, app_month, funding_month, draw_amount
    FROM (FROM runs, later_draws) LEFT JOIN (FROM loans WHERE product = 'LOC') USING (report_date, loan_num)
    UNION ALL BY NAME
    SELECT 'mail' AS event_type, 'New' AS cust_type, 'Base Loan' AS loan_type, 'DM' AS source, *
    FROM runs JOIN counted_mailings ON counts_from <= report_date AND book = 'main'
)
SELECT report_date, app_month, funding_month, cust_type, product, loan_type, state_adj, source, trans_month,
    if(event_type = 'mail', mailed, 0) AS total_letters,
    if(event_type = 'origination', applied, 0) AS total_apps,
    if(event_type = 'origination', loan_funded, 0) AS total_loans,
    if(event_type = 'origination', loan_amount, 0) AS total_amount_funded,
    if(event_type = 'draw', draw_amount, 0) AS subsequent_draws,
    if(event_type = 'payoff', 1, 0) AS total_paid_off,
    if(event_type = 'charge_off', 1, 0) AS total_charge_off,
    if(event_type = 'refi', 1, 0) AS total_refi,
    if(event_type = 'receivable', principal, 0) AS total_principal
FROM entries
