WITH described AS ({{store_operational_features}}), unscaled AS (
    SELECT
        store,
        list_concat(
            [
                store_size, total_departments, avg_store_week_sales, sales_per_size,
                coefficient_variation, avg_markdown, holiday_sales_ratio
            ]::DOUBLE[],
            [(slot IS NOT DISTINCT FROM store_type)::DOUBLE FOR slot IN slot_types]
        ) AS numbers
    FROM (
        SELECT
            *,
            (
                SELECT list(store_type ORDER BY frequency DESC, store_type)
                FROM (SELECT store_type, count(*) AS frequency
                    FROM described WHERE store_type IS NOT NULL GROUP BY store_type)
            ) AS slot_types
        FROM described
    )
), filled AS (
    SELECT store, place, coalesce(number, quantile_disc(number, 0.5) OVER (PARTITION BY place), 0) AS number
    FROM (SELECT store, generate_subscripts(numbers, 1) AS place, unnest(numbers) AS number FROM unscaled)
), scaled AS (
    SELECT
        store, place,
        CASE WHEN min(number) OVER axis = max(number) OVER axis THEN 0
            ELSE (number - avg(number) OVER axis) / stddev_samp(number) OVER axis END AS number
    FROM filled
    WINDOW axis AS (PARTITION BY place)
)
SELECT store, list(number ORDER BY place) AS features
FROM scaled
GROUP BY store
