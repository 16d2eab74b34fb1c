WITH pictures AS (
    SELECT lead_id, moment = TIMESTAMP '2020-03-15' AS is_new, lead_status, purchase_decision, purchase_price
    FROM leads JOIN (VALUES (TIMESTAMP '2020-01-01'), (TIMESTAMP '2020-03-15')) AS _ (moment)
        ON coalesce(greatest(effective.lower, asserted.lower) <= moment, true)
        AND coalesce(least(effective.upper, asserted.upper) > moment, true)
    WHERE effective IS NOT NULL AND asserted IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lead_id, moment
        ORDER BY asserted.lower DESC NULLS LAST, lead_status DESC NULLS LAST,
            purchase_decision DESC NULLS LAST, purchase_price DESC NULLS LAST
    )
)
SELECT lead_id,
    CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_new) THEN 'insert' ELSE 'delete' END AS change_type,
    last(lead_status ORDER BY is_new) AS lead_status,
    last(purchase_decision ORDER BY is_new) AS purchase_decision,
    last(purchase_price ORDER BY is_new) AS purchase_price
FROM pictures AS picture
GROUP BY lead_id
HAVING count(*) = count(DISTINCT (picture.lead_status, picture.purchase_decision, picture.purchase_price))
