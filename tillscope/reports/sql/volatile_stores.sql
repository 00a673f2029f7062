WITH weeks AS (
    SELECT store, store_type, round(sum(amount), 2) AS total
    FROM ({{report_rows}})
    GROUP BY store, store_type, sales_year, week_of_year
), swings AS (
    SELECT
        store, store_type,
        round(avg(total)::DECIMAL(38, 7), 2)::DOUBLE AS avg_store_week_sales,
        round(stddev_samp(total)::DECIMAL(38, 9), 2)::DOUBLE AS std_store_week_sales,
        round((stddev_samp(total) / nullif(avg(total), 0))::DECIMAL(38, 11), 4)::DOUBLE AS coefficient_variation,
        count(*) AS total_weeks
    FROM weeks
    GROUP BY ALL
)
SELECT
    *,
    (dense_rank() OVER (PARTITION BY store_type ORDER BY coefficient_variation DESC NULLS LAST))::INT AS volatility_rank
FROM swings
WHERE total_weeks >= 30
QUALIFY volatility_rank <= 5
