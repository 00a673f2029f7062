SELECT
    store, store_type, dept,
    total::DOUBLE AS dept_sales,
    whole::DOUBLE AS store_total_sales,
    round((100 * total / nullif(whole, 0))::DECIMAL(38, 9), 2)::DOUBLE AS contribution_percent,
    place AS dept_rank
FROM (SELECT *, sum(total) OVER (PARTITION BY store) AS whole FROM ({{department_sales}}))
WHERE place <= 3
