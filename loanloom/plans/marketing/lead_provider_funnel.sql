-- uses: lead_master
SELECT CAST(date_trunc('week', lead_created_at) AS DATE) AS lead_created_week, lead_provider, state,
    count(DISTINCT lead_id) AS lead_count,
    count(DISTINCT lead_id) FILTER (credit_report_pulled = 1) AS credit_pulls,
    count(DISTINCT lead_id) FILTER (purchased = 1) AS purchased,
    count(DISTINCT lead_id) FILTER (redirected = 1) AS redirected,
    count(DISTINCT lead_id) FILTER (accepted = 1) AS accepted,
    count(DISTINCT lead_id) FILTER (website_landed = 1) AS landed,
    count(DISTINCT lead_id) FILTER (offer_accepted = 1) AS offers_accepted,
    count(DISTINCT lead_id) FILTER (dm_offer = 1) AS dm_offers,
    count(DISTINCT lead_id) FILTER (application_number IS NOT NULL) AS applied,
    count(DISTINCT lead_id) FILTER (loan_funded = 1) AS funded
FROM lead_master
GROUP BY ALL
