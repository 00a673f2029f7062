SELECT
    sales_year,
    count(*) AS row_count,
    count(DISTINCT store) AS total_stores,
    min(week_date) AS first_week,
    max(week_date) AS last_week,
    fsum(weekly_sales) AS total_sales,
    fsum(markdown_total) AS total_markdown
FROM ({{enrich_weekly_sales}})
GROUP BY sales_year
