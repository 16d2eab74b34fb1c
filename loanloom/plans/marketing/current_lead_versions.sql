SELECT * FROM leads
WHERE effective IS NOT NULL AND asserted IS NOT NULL
    AND coalesce(greatest(effective.lower, asserted.lower) <= TIMESTAMP '2020-03-15', true)
    AND coalesce(least(effective.upper, asserted.upper) > TIMESTAMP '2020-03-15', true)
