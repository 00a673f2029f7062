SELECT *, avg_sales_with_markdown / avg_sales_without_markdown AS lift_ratio
FROM (
    SELECT
        store, dept,
        count(amount) FILTER (markdown > 0) AS records_with_markdown,
        count(amount) FILTER (markdown = 0) AS records_without_markdown,
        avg(amount) FILTER (markdown > 0) AS avg_sales_with_markdown,
        avg(amount) FILTER (markdown = 0) AS avg_sales_without_markdown
    FROM ({{report_rows}})
    GROUP BY ALL
)
WHERE records_with_markdown > 0 AND avg_sales_without_markdown > 0
