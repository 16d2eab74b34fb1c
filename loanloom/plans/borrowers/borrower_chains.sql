WITH RECURSIVE both_ways (loan_num, lms, other_num, other_lms) AS (
    SELECT loan_num, lms, retention_loan_num, retention_lms FROM retention_links
    UNION SELECT retention_loan_num, retention_lms, loan_num, lms FROM retention_links
), connected (loan_num, lms, member_num, member_lms) AS (
    SELECT loan_num, lms, loan_num, lms FROM both_ways WHERE loan_num IS NOT NULL AND lms IS NOT NULL
    UNION
    SELECT connected.loan_num, connected.lms, other_num, other_lms
    FROM connected JOIN both_ways ON both_ways.loan_num = member_num AND both_ways.lms = member_lms
    WHERE other_num IS NOT NULL AND other_lms IS NOT NULL
)
SELECT lms, loan_num, first(member_lms ORDER BY member_num, member_lms) AS chain_lms,
    min(member_num) AS chain_loan_num, count(*) AS chain_size
FROM connected
GROUP BY ALL
