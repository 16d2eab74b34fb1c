-- uses: eligible_leads
WITH parsed AS (
    SELECT lead_id, state_code AS state FROM lead_records WHERE record_type = 'parsed'
), scored AS (
    SELECT lead_id FROM lead_records WHERE record_type = 'underwriting'
), applied AS (
    SELECT lead_id, application_number, campaign FROM lead_records
    WHERE record_type = 'application'
        AND effective IS NOT NULL AND asserted IS NOT NULL
        AND coalesce(greatest(effective.lower, asserted.lower) <= TIMESTAMP '2020-03-15', true)
        AND coalesce(least(effective.upper, asserted.upper) > TIMESTAMP '2020-03-15', true)
), active AS (
    SELECT lead_id, offer_accepted, count_clicked_marketing_url > 0 OR count_clicked_redirect_url > 0 AS clicked
    FROM lead_records WHERE record_type = 'activity'
), redirects AS (
    SELECT lead_id FROM lead_records WHERE record_type = 'url' AND url_type = 'REDIRECT'
)
SELECT lead_id, lead_uuid, lead_created_at, price_point, state, reject_reason, purchase_decision, purchase_date,
    purchase_price, offer_amount, credit_report_pulled, purchased,
    if(lead_id IN (FROM redirects), 1, 0) AS redirected,
    accepted, if(clicked, 1, 0) AS website_landed, offer_accepted, lead_provider,
    if(campaign IS NULL, 0, 1) AS dm_offer,
    application_number, loan_funded, first_payment_default, first_payment_due,
    loan_expected_npv_initial, loan_expected_npv_adjusted, lead_created_month
FROM eligible_leads
JOIN parsed USING (lead_id)
LEFT JOIN scored USING (lead_id)
LEFT JOIN applied USING (lead_id)
LEFT JOIN active USING (lead_id)
LEFT JOIN (FROM applications WHERE book = 'main') USING (application_number)
