WITH weeks AS (
    SELECT store, store_type, week_date, sum(amount) AS total
    FROM ({{report_rows}}) WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT
    year(later.week_date)::INT AS sales_year,
    month(later.week_date)::INT AS sales_month,
    later.store_type,
    count(DISTINCT later.store) AS comparable_stores,
    count(*) AS comparable_weeks,
    round(sum(later.total), 2)::DOUBLE AS comparable_sales,
    round(sum(earlier.total), 2)::DOUBLE AS prior_year_sales,
    CASE WHEN sum(earlier.total) > 0
        THEN round((100 * sum(later.total - earlier.total) / sum(earlier.total))::DECIMAL(38, 9), 2)::DOUBLE
    END AS growth_percent
FROM weeks later JOIN weeks earlier ON later.store = earlier.store AND later.week_date = earlier.week_date + 364
GROUP BY ALL
