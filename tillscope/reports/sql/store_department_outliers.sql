SELECT
    store, store_type, dept,
    total::DOUBLE AS store_dept_sales,
    mean::DOUBLE AS avg_dept_sales_all_stores,
    (total - mean)::DOUBLE AS sales_gap,
    round((100 * (total - mean) / mean)::DECIMAL(38, 9), 2)::DOUBLE AS gap_percent
FROM (SELECT *, round((avg(total) OVER (PARTITION BY dept))::DECIMAL(38, 7), 2) AS mean FROM ({{department_sales}}))
WHERE mean > 0
QUALIFY row_number() OVER (ORDER BY abs(gap_percent) DESC NULLS LAST, store, dept) <= 20
