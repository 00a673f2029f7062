SELECT
    *,
    (ntile(4) OVER (PARTITION BY store_type ORDER BY total_sales DESC NULLS LAST, store))::INT
        AS sales_quartile_in_type,
    (dense_rank() OVER (PARTITION BY store_type ORDER BY sales_per_size DESC NULLS LAST))::INT
        AS efficiency_rank_in_type
FROM (
    SELECT
        store, store_type, size_group, store_size,
        count(DISTINCT dept) AS total_departments,
        round(sum(amount), 2)::DOUBLE AS total_sales,
        round(avg(amount)::DECIMAL(38, 8), 2)::DOUBLE AS avg_weekly_sales,
        round((sum(amount) / nullif(store_size, 0))::DECIMAL(38, 10), 4)::DOUBLE AS sales_per_size
    FROM ({{report_rows}})
    GROUP BY store, store_type, size_group, store_size
)
QUALIFY sales_quartile_in_type = 1 OR efficiency_rank_in_type <= 5
