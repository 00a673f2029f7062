SELECT
    * EXCLUDE (holiday, normal),
    holiday::DOUBLE AS avg_sales_holiday,
    normal::DOUBLE AS avg_sales_normal,
    (holiday - normal)::DOUBLE AS holiday_sales_lift,
    round((100 * (holiday - normal) / normal)::DECIMAL(38, 9), 2)::DOUBLE AS holiday_lift_percent,
    (dense_rank() OVER (ORDER BY (holiday / normal)::DECIMAL(38, 14) DESC))::INT AS holiday_impact_rank
FROM (
    SELECT
        store_type, size_group,
        count(*) FILTER (is_holiday) AS holiday_records,
        count(*) FILTER (NOT is_holiday) AS normal_records,
        round((avg(amount) FILTER (is_holiday))::DECIMAL(38, 8), 2) AS holiday,
        round((avg(amount) FILTER (NOT is_holiday))::DECIMAL(38, 8), 2) AS normal
    FROM ({{report_rows}})
    GROUP BY ALL
)
WHERE holiday IS NOT NULL AND normal > 0
