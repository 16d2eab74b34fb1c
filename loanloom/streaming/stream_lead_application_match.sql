WITH bought AS (
    SELECT DISTINCT lead_id, lead_created_at FROM leads
    WHERE purchase_decision = 'Purchased' AND lead_created_at IS NOT NULL
)
SELECT bought.lead_id, lead_created_at, application_number, recorded_at AS applied_at,
    (epoch_us(recorded_at) - epoch_us(lead_created_at)) // 1000000 AS seconds_to_apply
FROM bought LEFT JOIN lead_records
    ON lead_records.lead_id = bought.lead_id AND record_type = 'application' AND application_number IS NOT NULL
    AND recorded_at BETWEEN lead_created_at AND lead_created_at + INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY bought.lead_id, lead_created_at ORDER BY recorded_at, application_number) = 1
