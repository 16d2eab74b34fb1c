-- uses: current_lead_versions
SELECT lead_id, lead_uuid, lead_created_at, last_day(lead_created_at) AS lead_created_month,
    if(lead_provider = 1, 'lead_economy', 'it_media') AS lead_provider,
    price_point, reject_reason, purchase_decision, purchase_date, purchase_price, offer_amount,
    if(purchase_decision = 'Purchased' OR reject_reason IN ('Failed Lead Purchase Model', 'Leads WaterfallRules'), 1, 0)
        AS credit_report_pulled,
    if(purchase_date IS NULL, 0, 1) AS purchased,
    if(lead_status = 'Accepted', 1, 0) AS accepted
FROM current_lead_versions
WHERE lead_created_at >= DATE '2018-09-30'
    -- Reject reasons of the first screens.
    AND coalesce(reject_reason, '') NOT IN (
        'Cool Off', 'Existing Python Identity', 'Existing Identity Check in BSF', 'Bank Account Number Length',
        'Monthly Pay Amount', 'State Check', 'Blacklisted Routing Number', 'Clarity/GDS error',
        'Price Point Reject', 'Over Time Limit'
    )
