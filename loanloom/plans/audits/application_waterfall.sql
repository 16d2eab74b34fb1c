-- uses: screened_applications
WITH screened AS (
    SELECT application_number, count(*) AS passes FROM screened_applications GROUP BY ALL
), fates AS (
    SELECT book, last_day(applicant_transaction_datetime) AS app_month, coalesce(passes, 0) AS times,
        CASE
            WHEN app_month IS NULL THEN 'undated'
            WHEN app_month > DATE '2020-02-29' THEN 'late'
            WHEN times = 0 AND application_number IN (
                SELECT application_number FROM duplicate_flags WHERE duplicate_application_flg
            ) THEN 'duplicate'
            WHEN times = 0 THEN 'undecided'
            WHEN book = 'main' AND state_code IS NULL THEN 'stateless'
            ELSE 'reported'
        END AS fate
    FROM applications LEFT JOIN screened USING (application_number)
)
SELECT book, app_month, count(*) AS received,
    count(*) FILTER (fate = 'undated') AS undated,
    count(*) FILTER (fate = 'late') AS after_report_date,
    count(*) FILTER (fate = 'duplicate') AS duplicates,
    count(*) FILTER (fate = 'undecided') AS without_verdict,
    count(*) FILTER (fate = 'stateless') AS without_state,
    sum(if(fate = 'reported', times - 1, 0)) AS counted_again,
    sum(if(fate = 'reported', times, 0)) AS reported
FROM fates
GROUP BY ALL
