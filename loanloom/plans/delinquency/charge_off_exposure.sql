WITH charge_offs AS (
    SELECT application_number, loan_num, loan_charge_off_date AS charge_off_date, snapshot_date,
        principal_balance AS exposure,
        coalesce((
            SELECT sum(amount) FROM loan_transactions AS posting
            WHERE posting.loan_id = loan_num AND transaction_type = 'payment'
                AND transaction_date > loan_charge_off_date
        ), 0) AS recovered
    FROM applications LEFT JOIN loan_snapshots
        ON loan_snapshots.book = 'main' AND loan_id = loan_num
        AND principal_balance IS NOT NULL AND snapshot_date <= loan_charge_off_date
    WHERE applications.book = 'main' AND lms = 'LP' AND loan_funded = 1 AND loan_charge_off_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY application_number ORDER BY snapshot_date DESC, snapshot_id DESC) = 1
)
SELECT *, exposure - recovered AS net_loss FROM charge_offs
