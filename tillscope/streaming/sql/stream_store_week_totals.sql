SELECT
    store,
    week_date,
    count(*) AS total_departments,
    fsum(weekly_sales) AS store_week_sales,
    max(reported_at) AS last_reported_at
FROM ({{current_reports}})
GROUP BY store, week_date
