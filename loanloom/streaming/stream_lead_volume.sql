WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, lead_created_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM leads WHERE lead_created_at IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, lead_provider,
    count(DISTINCT lead_id) AS lead_count,
    count(DISTINCT lead_id) FILTER (purchase_decision = 'Purchased') AS purchased,
    purchased / lead_count AS purchase_rate
FROM windowed
GROUP BY window_start, lead_provider
