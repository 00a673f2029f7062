WITH enriched AS (
    SELECT s.is_training, {{added_columns}}
    FROM (
        SELECT store, dept, week_date, is_holiday, true AS is_training FROM dept_week_sales WHERE weekly_sales >= 0
        UNION ALL
        SELECT DISTINCT store, dept, week_date, is_holiday, false FROM scoring_weeks
    ) s
    LEFT JOIN (SELECT DISTINCT * FROM store_week_features) f USING (store, week_date, is_holiday)
    LEFT JOIN stores d USING (store)
), inputs AS (
    SELECT
        is_training,
        unnest(['store_size', 'temperature', 'fuel_price', 'markdown1', 'markdown2', 'markdown3', 'markdown4',
            'markdown5', 'cpi', 'unemployment']) AS input_name,
        unnest([store_size::DOUBLE, temperature, fuel_price, markdown1, markdown2, markdown3, markdown4,
            markdown5, cpi, unemployment]) AS v
    FROM enriched
), cuts AS (
    SELECT input_name, [ordered[(len(ordered) * j + 9) // 10] FOR j IN generate_series(1, 9)] AS cuts
    FROM (SELECT input_name, list(v ORDER BY v) AS ordered FROM inputs WHERE is_training AND v IS NOT NULL GROUP BY 1)
), bins AS (
    SELECT input_name, count_if(is_training) AS trained, count_if(NOT is_training) AS scored
    FROM inputs LEFT JOIN cuts USING (input_name)
    GROUP BY input_name, v IS NULL, len([cut FOR cut IN cuts IF cut < v])
), shares AS (
    SELECT
        input_name,
        greatest(trained / sum(trained) OVER (PARTITION BY input_name), 0.0001) AS t,
        greatest(scored / sum(scored) OVER (PARTITION BY input_name), 0.0001) AS s
    FROM bins
), means AS (
    SELECT input_name, avg(v) FILTER (is_training) AS training_mean, avg(v) FILTER (NOT is_training) AS scoring_mean
    FROM inputs
    GROUP BY 1
    HAVING count(DISTINCT is_training) = 2
)
FROM means JOIN (SELECT input_name, sum((s - t) * ln(s / t)) AS stability_index FROM shares GROUP BY 1) USING (input_name)
