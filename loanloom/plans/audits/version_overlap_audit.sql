WITH ranges AS (
    SELECT 'leads' AS table_name, lead_id AS entity_id, effective, asserted FROM leads
    UNION SELECT 'draws', draw_id, effective, asserted FROM draws
), versions AS MATERIALIZED (
    SELECT table_name, entity_id, row_number() OVER () AS number,
        coalesce(effective.lower, '-infinity') AS true_from, coalesce(effective.upper, 'infinity') AS true_to,
        coalesce(asserted.lower, '-infinity') AS known_from, coalesce(asserted.upper, 'infinity') AS known_to
    FROM ranges WHERE effective IS NOT NULL AND asserted IS NOT NULL
), conflicts AS (
    SELECT table_name, entity_id, count(*) AS conflict_pairs
    FROM versions AS a JOIN versions AS b USING (table_name, entity_id)
    WHERE a.number < b.number
        AND greatest(a.true_from, b.true_from) < least(a.true_to, b.true_to)
        AND greatest(a.known_from, b.known_from) < least(a.known_to, b.known_to)
    GROUP BY ALL
)
SELECT table_name, entity_id, count(*) AS version_count, conflict_pairs,
    count(*) FILTER (
        greatest(true_from, known_from) <= TIMESTAMP '2020-03-15' AND least(true_to, known_to) > TIMESTAMP '2020-03-15'
    ) AS current_versions
FROM versions JOIN conflicts USING (table_name, entity_id)
GROUP BY ALL
