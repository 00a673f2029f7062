SELECT
    * EXCLUDE (known_before),
    (list_count([temperature, fuel_price, cpi, unemployment]) - known_before)::INT AS carried_count
FROM (
    SELECT
        store, week_date,
        last_value(temperature IGNORE NULLS) OVER so_far AS temperature,
        last_value(fuel_price IGNORE NULLS) OVER so_far AS fuel_price,
        last_value(cpi IGNORE NULLS) OVER so_far AS cpi,
        last_value(unemployment IGNORE NULLS) OVER so_far AS unemployment,
        known_before
    FROM (SELECT DISTINCT *, list_count([temperature, fuel_price, cpi, unemployment]) AS known_before
        FROM store_week_features)
    WINDOW so_far AS (PARTITION BY store ORDER BY week_date)
)
