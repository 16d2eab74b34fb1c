-- uses: loan_base
WITH lives AS (
    SELECT product, cust_type, charge_off_date,
        list_min(list_filter([charge_off_date, refi_date, paid_off_date], lambda day: day <= DATE '2020-02-29'))
            AS ended_on,
        CAST(greatest(coalesce(ended_on, DATE '2020-02-29') - funding_date, 0) AS INTEGER) AS duration
    FROM loan_base WHERE funding_date <= DATE '2020-02-29'
), endings AS (
    SELECT DISTINCT product, cust_type, duration AS days_on_book FROM lives WHERE ended_on IS NOT NULL
), counted AS (
    SELECT product, cust_type, days_on_book, count(*) AS at_risk,
        count(*) FILTER (duration = days_on_book AND ended_on = charge_off_date) AS charged_off,
        count(ended_on) FILTER (duration = days_on_book AND ended_on IS DISTINCT FROM charge_off_date) AS repaid
    FROM endings JOIN lives USING (product, cust_type)
    WHERE duration >= days_on_book
    GROUP BY ALL
), surviving AS (
    SELECT *, product(1 - (charged_off + repaid) / at_risk) OVER so_far AS survival,
        product(1 - (charged_off + repaid) / at_risk) OVER (so_far ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
            AS survival_before
    FROM counted
    WINDOW so_far AS (PARTITION BY product, cust_type ORDER BY days_on_book)
)
SELECT * EXCLUDE (survival_before),
    sum(charged_off / at_risk * coalesce(survival_before, 1))
        OVER (PARTITION BY product, cust_type ORDER BY days_on_book) AS charge_off_incidence
FROM surviving
