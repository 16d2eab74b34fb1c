WITH RECURSIVE loans AS (
    SELECT {'num': loan_num, 'lms': lms} AS loan, count(*) FILTER (refinance_loan_flag = 1) > 0 AS is_refinance
    FROM applications
    WHERE book = 'main' AND loan_funded = 1 AND lms IS NOT NULL AND loan_num IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT DISTINCT earlier.loan AS earlier, later.loan AS later
    FROM retention_links
    JOIN loans AS earlier ON earlier.loan.num = loan_num AND earlier.loan.lms = lms
    JOIN loans AS later ON later.loan.num = retention_loan_num AND later.loan.lms = retention_lms
    WHERE later.is_refinance
), reached (loan, base, rollovers) USING KEY (loan, base) AS (
    SELECT loan, loan, 0 FROM loans WHERE NOT is_refinance
    UNION ALL
    SELECT DISTINCT later, reached.base, reached.rollovers + 1
    FROM reached JOIN steps ON earlier = reached.loan
    ANTI JOIN recurring.reached AS known ON known.loan = later AND known.base = reached.base
)
SELECT loan.lms AS lms, loan.num AS loan_num, rollovers, base.lms AS base_lms, base.num AS base_loan_num
FROM loans LEFT JOIN reached USING (loan)
WHERE is_refinance
QUALIFY row_number() OVER (PARTITION BY loan ORDER BY rollovers, base.num, base.lms) = 1
