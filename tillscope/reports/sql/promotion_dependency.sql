SELECT
    store, store_type,
    total::DOUBLE AS total_sales,
    promoted::DOUBLE AS promo_sales,
    round((100 * promoted / total)::DECIMAL(38, 9), 2)::DOUBLE AS promo_sales_ratio,
    round((100 * promoted_row_share)::DECIMAL(38, 9), 2)::DOUBLE AS promo_record_ratio,
    (dense_rank() OVER (PARTITION BY store_type ORDER BY (promoted / total)::DECIMAL(38, 14) DESC))::INT
        AS promo_dependency_rank
FROM (
    SELECT
        store, store_type,
        round(sum(amount), 2) AS total,
        coalesce(round(sum(amount) FILTER (markdown > 0), 2), 0) AS promoted,
        avg((markdown > 0)::INT) AS promoted_row_share
    FROM ({{report_rows}})
    GROUP BY ALL
)
WHERE total > 0
QUALIFY promo_dependency_rank <= 5
