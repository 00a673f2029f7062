WITH valid AS (
    SELECT * FROM ({{enrich_weekly_sales}}) WHERE weekly_sales >= 0
), fitted AS (
    SELECT
        *,
        (SELECT quantile_disc(store_size, 0.5) FROM valid) AS median_size,
        (
            SELECT list(store_type ORDER BY frequency DESC, store_type)
            FROM (SELECT store_type, count(*) AS frequency FROM valid WHERE store_type IS NOT NULL GROUP BY store_type)
        ) AS slot_types
    FROM valid
)
SELECT
    store, dept, week_date, weekly_sales,
    list_concat(
        [
            store, dept, coalesce(store_size, median_size, 0), (is_holiday IS TRUE)::INT, sales_year, sales_month,
            week_of_year, temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5, cpi,
                unemployment
        ]::DOUBLE[],
        [(slot IS NOT DISTINCT FROM store_type)::DOUBLE FOR slot IN slot_types]
    ) AS features
FROM fitted
