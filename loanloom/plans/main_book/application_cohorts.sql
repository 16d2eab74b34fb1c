-- uses: labelled_applications
SELECT application_number, application_date, cust_type, product, loan_type, state_adj, source
FROM labelled_applications
