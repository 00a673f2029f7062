WITH totals AS (
    SELECT store, sales_year, sales_month, round(sum(amount), 2) AS total FROM ({{report_rows}}) GROUP BY ALL
)
SELECT
    this.store, this.sales_year, this.sales_month,
    this.total::DOUBLE AS monthly_sales,
    earlier.total::DOUBLE AS prior_year_sales,
    CASE WHEN earlier.total > 0 THEN 100 * (this.total - earlier.total) / earlier.total END AS growth_percent
FROM totals this
LEFT JOIN totals earlier
    ON earlier.store = this.store AND earlier.sales_month = this.sales_month
        AND earlier.sales_year = this.sales_year - 1
