WITH means AS (
    SELECT
        dept,
        count(*) FILTER (is_holiday) AS holiday_records,
        count(*) FILTER (NOT is_holiday) AS normal_records,
        avg(amount) FILTER (is_holiday) AS avg_sales_holiday,
        avg(amount) FILTER (NOT is_holiday) AS avg_sales_normal
    FROM ({{report_rows}})
    GROUP BY dept
), lifts AS (
    SELECT
        *,
        round((100 * avg_sales_holiday / avg_sales_normal - 100)::DECIMAL(38, 9), 2)::DOUBLE AS holiday_lift_percent
    FROM means
    WHERE avg_sales_holiday IS NOT NULL AND avg_sales_normal > 0
)
SELECT *, (dense_rank() OVER (ORDER BY holiday_lift_percent DESC))::INT AS holiday_rank
FROM lifts
