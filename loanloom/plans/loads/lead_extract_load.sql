SELECT * EXCLUDE (effective, asserted),
    effective.lower AS effective_from, effective.upper AS effective_to,
    asserted.lower AS asserted_from, asserted.upper AS asserted_to
FROM leads
WHERE effective IS NOT NULL AND (effective.lower >= effective.upper) IS NOT TRUE
    AND asserted IS NOT NULL AND (asserted.lower >= asserted.upper) IS NOT TRUE
