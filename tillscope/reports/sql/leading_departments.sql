SELECT
    dept,
    count(*) AS number_of_stores,
    sum(total)::DOUBLE AS total_sales_from_top_rank,
    round(avg(total)::DECIMAL(38, 7), 2)::DOUBLE AS avg_sales_per_store,
    (dense_rank() OVER (ORDER BY count(*) DESC))::INT AS department_rank
FROM ({{department_sales}})
WHERE place = 1
GROUP BY dept
