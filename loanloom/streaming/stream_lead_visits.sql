WITH moments AS (
    SELECT lead_id, recorded_at, count(*) AS calls, count(*) FILTER (url_type = 'REDIRECT') AS redirects,
        lag(recorded_at) OVER (PARTITION BY lead_id ORDER BY recorded_at) AS before
    FROM (SELECT DISTINCT lead_id, recorded_at, url_type, url FROM lead_records WHERE record_type = 'url')
    WHERE recorded_at IS NOT NULL
    GROUP BY lead_id, recorded_at
), grouped AS (
    SELECT *, max(if(recorded_at <= before + INTERVAL 30 MINUTE, NULL, recorded_at))
        OVER (PARTITION BY lead_id ORDER BY recorded_at) AS visit_start
    FROM moments
)
SELECT lead_id, visit_start, max(recorded_at) AS visit_end, sum(calls) AS call_count, sum(redirects) AS redirect_count
FROM grouped
GROUP BY ALL
