SELECT
    report_day,
    count(*) AS deliveries,
    count(DISTINCT report_id) AS reports,
    count(DISTINCT report_id) FILTER (weekly_sales IS NULL) AS null_amounts,
    count(DISTINCT report_id) FILTER (weekly_sales < 0) AS negative_amounts,
    count(DISTINCT report_id) FILTER (is_holiday IS NULL) AS null_flags,
    count(DISTINCT report_id) FILTER (store NOT IN (SELECT store FROM stores)) AS unlisted_store_reports,
    count(DISTINCT report_id) FILTER (report_day - week_date > 7) AS late_reports
FROM (SELECT *, make_timestamp(epoch_us(reported_at))::DATE AS report_day FROM sales_feed)
GROUP BY report_day
