SELECT
    store,
    store IN (SELECT store FROM stores) AS is_listed,
    count(dept) AS sales_rows,
    count(dept) FILTER (same_flag) AS matched_rows,
    count(dept) FILTER (has_week AND same_flag IS NOT TRUE) AS flag_mismatch_rows,
    count(dept) FILTER (NOT has_week) AS no_feature_rows,
    count(dept) FILTER (same_flag AND has_unknown) AS incomplete_rows
FROM (
    SELECT
        s.store, s.dept,
        f.store IS NOT NULL AS has_week,
        s.is_holiday = f.is_holiday AS same_flag,
        temperature + fuel_price + cpi + unemployment IS NULL AS has_unknown
    FROM dept_week_sales s
    LEFT JOIN (SELECT DISTINCT * FROM store_week_features) f USING (store, week_date)
)
FULL JOIN stores USING (store)
GROUP BY 1, 2
