SELECT key_column, key_value, count(*) AS approx_rows, (SELECT count(*) FROM dept_week_sales) AS total_rows
FROM (UNPIVOT (SELECT store, dept FROM dept_week_sales) ON store, dept INTO NAME key_column VALUE key_value)
GROUP BY key_column, key_value
HAVING 100 * count(*) >= (SELECT count(*) FROM dept_week_sales)
