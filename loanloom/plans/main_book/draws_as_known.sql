-- uses: reported_month_ends
WITH known AS (
    SELECT month_end AS close_date, last_day(draw_effective_date) AS draw_month,
        count(*) AS draw_count, coalesce(sum(draw_amount), 0) AS draw_amount
    FROM draws JOIN reported_month_ends
        ON coalesce(greatest(effective.lower, asserted.lower) <= month_end + INTERVAL 1 DAY, true)
        AND coalesce(least(effective.upper, asserted.upper) > month_end + INTERVAL 1 DAY, true)
    WHERE effective IS NOT NULL AND asserted IS NOT NULL AND draw_status_id = 2 AND draw_effective_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, draw_amount - arg_min(draw_amount, close_date) OVER (PARTITION BY draw_month) AS restated_by
FROM known
