SELECT
    sales_year, sales_month,
    round(part, 2)::DOUBLE AS monthly_revenue,
    round(whole, 2)::DOUBLE AS yearly_revenue,
    round((100 * part / nullif(whole, 0))::DECIMAL(38, 11), 4)::DOUBLE AS monthly_revenue_percent
FROM (
    SELECT sales_year, sales_month, sum(amount) AS part, sum(sum(amount)) OVER (PARTITION BY sales_year) AS whole
    FROM ({{report_rows}})
    GROUP BY sales_year, sales_month
)
