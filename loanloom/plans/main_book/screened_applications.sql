-- Applications of any book, once for each time that the duplicate check lets them count.
SELECT *, CAST(applicant_transaction_datetime AS DATE) AS application_date
FROM (
    SELECT * FROM applications ANTI JOIN duplicate_flags USING (application_number)
    UNION ALL
    SELECT applications.* FROM applications JOIN duplicate_flags USING (application_number)
    WHERE NOT duplicate_application_flg
)
