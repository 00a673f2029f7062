SELECT
    store, dept,
    total::DOUBLE AS dept_sales,
    round((100 * reached / whole)::DECIMAL(38, 9), 2)::DOUBLE AS cumulative_percent,
    CASE WHEN 100 * (reached - total) < 80 * whole THEN 'A' WHEN 100 * (reached - total) < 95 * whole THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT
        *,
        sum(total) OVER (PARTITION BY store ORDER BY total DESC, dept) AS reached,
        sum(total) OVER (PARTITION BY store) AS whole
    FROM ({{department_sales}})
    WHERE total > 0
)
