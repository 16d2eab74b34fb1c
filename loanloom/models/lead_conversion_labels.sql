-- The leads that the conversion model scores, with their labels.
SELECT lead_id, CAST(lead_id IN (
    SELECT lead_id FROM lead_records JOIN applications USING (application_number)
    WHERE record_type = 'application' AND loan_funded = 1
) AS INTEGER) AS label
FROM leads
WHERE purchase_decision = 'Purchased'
GROUP BY lead_id
HAVING min(lead_created_at) >= DATE '2019-10-01' AND min(lead_created_at) < DATE '2020-03-01'
