SELECT
    * EXCLUDE (promoted, plain),
    promoted::DOUBLE AS avg_sales_with_markdown,
    plain::DOUBLE AS avg_sales_without_markdown,
    (promoted - plain)::DOUBLE AS markdown_sales_lift,
    round((100 * (promoted - plain) / plain)::DECIMAL(38, 9), 2)::DOUBLE AS markdown_lift_percent
FROM (
    SELECT
        store_type, size_group,
        count(*) AS total_records,
        count(*) FILTER (markdown > 0) AS records_with_markdown,
        count(*) FILTER (markdown = 0) AS records_without_markdown,
        round((avg(markdown) FILTER (markdown > 0))::DECIMAL(38, 8), 2)::DOUBLE AS avg_markdown_when_used,
        round((avg(amount) FILTER (markdown > 0))::DECIMAL(38, 8), 2) AS promoted,
        round((avg(amount) FILTER (markdown = 0))::DECIMAL(38, 8), 2) AS plain
    FROM ({{report_rows}})
    GROUP BY ALL
)
WHERE promoted IS NOT NULL AND plain > 0
