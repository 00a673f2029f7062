WITH ranks AS (
    SELECT
        store, sales_year, sales_month,
        round(sum(amount), 2)::DOUBLE AS monthly_sales,
        (rank() OVER (PARTITION BY sales_year, sales_month ORDER BY round(sum(amount), 2) DESC))::INT AS store_rank
    FROM ({{report_rows}})
    WHERE amount IS NOT NULL
    GROUP BY store, sales_year, sales_month
)
SELECT this.*, earlier.store_rank AS previous_rank, earlier.store_rank - this.store_rank AS places_gained
FROM ranks this
LEFT JOIN ranks earlier
    ON earlier.store = this.store
    AND make_date(earlier.sales_year, earlier.sales_month, 1) + INTERVAL 1 MONTH = make_date(this.sales_year,
        this.sales_month, 1)
