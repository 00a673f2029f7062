WITH valid AS (
    SELECT * FROM ({{report_rows}}) WHERE weekly_sales >= 0
), steadiness AS (
    SELECT store, avg(total) AS weekly_mean, stddev_samp(total) AS weekly_spread
    FROM (SELECT store, sum(amount) AS total FROM valid GROUP BY store, week_date)
    GROUP BY store
)
SELECT
    store, store_type, store_size,
    count(DISTINCT dept) AS total_departments,
    round(sum(amount), 2)::DOUBLE AS total_sales,
    round(weekly_mean::DECIMAL(38, 7), 2)::DOUBLE AS avg_store_week_sales,
    round((sum(amount) / nullif(store_size, 0))::DECIMAL(38, 10), 4)::DOUBLE AS sales_per_size,
    round((weekly_spread / nullif(weekly_mean, 0))::DECIMAL(38, 11), 4)::DOUBLE AS coefficient_variation,
    round(avg(markdown)::DECIMAL(38, 8), 2)::DOUBLE AS avg_markdown,
    round((sum(if(is_holiday, amount, 0)) / nullif(sum(amount), 0))::DECIMAL(38, 11), 4)::DOUBLE AS holiday_sales_ratio
FROM valid JOIN steadiness USING (store)
GROUP BY store, store_type, store_size, weekly_mean, weekly_spread
