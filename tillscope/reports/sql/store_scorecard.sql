WITH known AS (
    SELECT * FROM ({{report_rows}}) WHERE amount IS NOT NULL
), totals AS (
    SELECT
        store, store_type,
        round(sum(amount), 2) AS total,
        coalesce(round(sum(amount) FILTER (markdown > 0), 2), 0) AS promoted,
        avg(amount) FILTER (is_holiday) AS holiday_mean,
        avg(amount) FILTER (NOT is_holiday) AS normal_mean
    FROM known
    GROUP BY ALL
), best AS (
    SELECT store, dept AS top_dept
    FROM known
    GROUP BY store, dept
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY round(sum(amount), 2) DESC, dept) = 1
)
SELECT
    store, store_type,
    total::DOUBLE AS total_sales,
    (dense_rank() OVER (PARTITION BY store_type ORDER BY total DESC))::INT AS rank_in_type,
    top_dept,
    CASE WHEN total > 0 THEN promoted / total END AS promo_share,
    CASE WHEN normal_mean > 0 THEN holiday_mean / normal_mean END AS holiday_ratio
FROM totals JOIN best USING (store)
