SELECT
    if(grouping(kind) = 1, 'ALL_TYPES', kind) AS store_type,
    if(grouping(period) = 1, 'ALL_YEARS', period::VARCHAR) AS sales_year,
    if(grouping(holiday) = 1, 'ALL_HOLIDAY_GROUPS', if(holiday, 'Holiday Week', 'Normal Week')) AS holiday_group,
    count(*) AS total_records,
    count(DISTINCT store) AS total_stores,
    round(sum(amount), 2)::DOUBLE AS total_sales,
    round(avg(amount)::DECIMAL(38, 8), 2)::DOUBLE AS avg_weekly_sales
FROM (SELECT store, amount, store_type AS kind, sales_year AS period, is_holiday IS TRUE AS holiday
    FROM ({{report_rows}}))
GROUP BY CUBE (kind, period, holiday)
HAVING count(*) > 0
