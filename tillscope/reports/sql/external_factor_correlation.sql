WITH factors AS (
    UNPIVOT (
        SELECT DISTINCT
            store, week_date, is_holiday, temperature, fuel_price, cpi, unemployment,
            round(coalesce(list_sum([markdown1, markdown2, markdown3, markdown4, markdown5]), 0), 6) AS markdown_total
        FROM store_week_features
    )
    ON temperature, fuel_price, cpi, unemployment, markdown_total INTO NAME factor VALUE level
)
SELECT
    dept, factor,
    count(*) AS pair_count,
    CASE WHEN count(DISTINCT weekly_sales) > 1
        AND count(DISTINCT level) > 1 THEN corr(weekly_sales, level) END AS correlation
FROM dept_week_sales JOIN factors USING (store, week_date, is_holiday)
WHERE weekly_sales IS NOT NULL AND level IS NOT NULL
GROUP BY dept, factor
HAVING pair_count >= 30
