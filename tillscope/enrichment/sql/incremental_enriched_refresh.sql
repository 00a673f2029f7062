SELECT
    sales_year, sales_month,
    count(*) AS row_count,
    fsum(weekly_sales) AS total_sales,
    fsum(markdown_total) AS total_markdown,
    bool_or(change_kind <> 'kept') AS rewritten
FROM (
    SELECT
        s.weekly_sales, s.change_kind,
        {{added_columns}}
    FROM ({{sales_feed_upsert}}) s
    LEFT JOIN (SELECT DISTINCT * FROM store_week_features) f USING (store, week_date, is_holiday)
    LEFT JOIN stores d USING (store)
)
GROUP BY ALL
