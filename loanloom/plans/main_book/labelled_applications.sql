-- The main book's screened applications with all their columns and their cohort labels.
-- uses: screened_applications
SELECT *,
    CASE state_code WHEN 'CA' THEN 'Plus' WHEN 'KS' THEN 'LOC' WHEN 'TN' THEN 'LOC' ELSE 'Core' END AS product,
    CASE previous_customer
        WHEN '1' THEN if(product = 'Plus', 'VIP', 'Previous')
        WHEN '2' THEN if(product = 'Plus', 'Returning', 'Previous')
        ELSE 'New'
    END AS cust_type,
    if(refinance_loan_flag = 1, 'refi', 'base loan') AS loan_type,
    if(state_code IN ('OH', 'TX', 'VA'), state_code, 'Non-CSO') AS state_adj,
    CASE
        WHEN customer_type IS NULL THEN if(product = 'Plus', NULL, 'Other')
        WHEN customer_type = 'Previous' THEN 'Other'
        WHEN length(customer_type) < 6 THEN substr(customer_type, 7 - length(customer_type))
        ELSE substr(customer_type, 7)
    END AS source
FROM screened_applications
WHERE book = 'main' AND state_code IS NOT NULL AND application_date <= DATE '2020-02-29'
