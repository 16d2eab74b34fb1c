-- The month-end snapshots that the charge-off warning model scores, with their labels.
-- uses: corrected_snapshots
WITH loans AS (
    SELECT loan_num AS loan_id, coalesce(min(loan_charge_off_date), 'infinity') AS charged_off_on
    FROM applications WHERE book = 'main' AND lms = 'LP' AND loan_funded = 1
    GROUP BY ALL
)
SELECT loan_id, snapshot_date, CAST(charged_off_on <= snapshot_date + 120 AS INTEGER) AS label
FROM corrected_snapshots JOIN loans USING (loan_id)
WHERE book = 'main' AND loan_status_id = 4 AND days_past_due <= 30 AND charged_off_on > snapshot_date
    AND snapshot_date = last_day(snapshot_date) AND snapshot_date BETWEEN DATE '2019-06-30' AND DATE '2019-11-30'
