-- Takes `reported` from the aged balances themselves, and `counted_again` as what is left to explain.
-- uses: reported_month_ends loan_base aged_balances
WITH tested AS (
    SELECT snapshot_date, coalesce(principal_balance, 0) AS balance,
        (loan_status_text IN ('Active', 'Closed') AND loan_sub_status_id NOT IN (36, 39)) IS TRUE AS is_owed,
        coalesce(days_past_due, -1) AS days,
        EXISTS (FROM loan_base WHERE lms = 'LP' AND loan_num = loan_id) AS is_known
    FROM loan_snapshots
    WHERE book = 'main' AND snapshot_date IN (FROM reported_month_ends)
), steps AS (
    SELECT snapshot_date, sum(balance) AS archived,
        sum(if(is_owed, 0, balance)) AS not_owed,
        sum(if(is_owed AND days < 0, balance, 0)) AS unaged,
        sum(if(is_owed AND days > 60, balance, 0)) AS over_60_days,
        sum(if(is_owed AND days BETWEEN 0 AND 60 AND NOT is_known, balance, 0)) AS without_application
    FROM tested
    GROUP BY ALL
)
SELECT steps.*,
    coalesce(aged, 0) - (archived - not_owed - unaged - over_60_days - without_application) AS counted_again,
    coalesce(aged, 0) AS reported
FROM steps LEFT JOIN (SELECT snapshot_date, sum(principal) AS aged FROM aged_balances GROUP BY ALL)
    USING (snapshot_date)
