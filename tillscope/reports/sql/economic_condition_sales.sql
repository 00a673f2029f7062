WITH levels AS (
    SELECT
        store_type,
        ['Low', 'Medium', 'High'][1 + (fuel_price >= 3)::INT + (fuel_price > 3.7)::INT] || ' Fuel Price' AS fuel_group,
        ['Low', 'Medium', 'High'][1 + (cpi >= 150)::INT + (cpi > 220)::INT] || ' CPI' AS cpi_group,
        ['Low', 'Medium', 'High'][1 + (unemployment >= 6)::INT + (unemployment > 9)::INT] || ' Unemployment'
            AS unemployment_group,
        round((avg(amount) OVER (PARTITION BY store_type))::DECIMAL(38, 8), 2) AS type_mean,
        amount
    FROM ({{report_rows}})
    WHERE store_type IS NOT NULL
), mixes AS (
    SELECT
        * EXCLUDE (amount),
        count(*) AS total_records,
        round(sum(amount), 2)::DOUBLE AS total_sales,
        round(avg(amount)::DECIMAL(38, 8), 2) AS mean
    FROM levels
    GROUP BY ALL
)
SELECT
    * EXCLUDE (mean, type_mean),
    mean::DOUBLE AS avg_weekly_sales,
    type_mean::DOUBLE AS avg_sales_by_type,
    (mean - type_mean)::DOUBLE AS difference_from_type_avg,
    round((100 * (mean - type_mean) / nullif(type_mean, 0))::DECIMAL(38, 9), 2)::DOUBLE AS difference_percent
FROM mixes
WHERE total_records >= 1000
