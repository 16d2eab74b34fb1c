WITH tests AS (
    SELECT application_number, book, loan_funded = 1 AS funded,
        applicant_transaction_datetime IS NULL AS no_application_time,
        regexp_full_match(state_code, '[A-Z][A-Z]') IS NOT TRUE AS bad_state,
        funded IS NOT TRUE AND coalesce(loan_paid_off_date, loan_charge_off_date) IS NOT NULL AS unfunded_outcome,
        funded AND (lms IS NULL OR loan_num IS NULL) AS no_loan_key,
        funded AND loan_funded_date IS NULL AS no_funding_date,
        funded AND coalesce(loan_actual_amount, 0) <= 0 AS bad_amount,
        funded AND coalesce(loan_term_in_days, 0) <= 0 AS bad_term,
        funded AND (loan_paid_off_date < loan_funded_date OR loan_charge_off_date < loan_funded_date)
            AS outcome_before_funding,
        funded AND book = 'main' AND loan_paid_off_date IS NOT NULL
            AND (refinance_payoff_flag IN (0, 1)) IS NOT TRUE AS unclassified_payoff,
        funded AND NOT no_loan_key
            AND count(*) FILTER (loan_funded = 1) OVER (PARTITION BY book, lms, loan_num) > 1 AS shared_loan_key
    FROM applications
)
SELECT application_number, rule_name, book
FROM tests UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (application_number, book, funded))))
WHERE is_broken
