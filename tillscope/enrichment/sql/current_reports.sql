SELECT * FROM sales_feed
QUALIFY row_number() OVER (PARTITION BY store, dept, week_date ORDER BY reported_at DESC, report_id DESC) = 1
