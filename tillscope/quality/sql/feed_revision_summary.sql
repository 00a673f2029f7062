WITH history AS (
    SELECT store, dept, week_date, sum(weekly_sales::DECIMAL(28, 6)) AS earlier, count(*) AS found
    FROM dept_week_sales
    GROUP BY ALL
), compared AS (
    SELECT *, weekly_sales::DECIMAL(28, 6) AS amount, coalesce(amount, 0) - coalesce(earlier, 0) AS change
    FROM ({{current_reports}}) LEFT JOIN history USING (store, dept, week_date)
)
SELECT
    year(week_date)::INT AS sales_year,
    month(week_date)::INT AS sales_month,
    count(*) FILTER (found IS NULL) AS new_keys,
    count(found) FILTER (amount IS NOT DISTINCT FROM earlier) AS confirmed_keys,
    count(found) FILTER (amount IS DISTINCT FROM earlier) AS changed_keys,
    coalesce(sum(change) FILTER (found IS NULL), 0)::DOUBLE AS added_sales,
    coalesce(sum(change) FILTER (found > 0), 0)::DOUBLE AS net_revision,
    coalesce(sum(abs(change)) FILTER (found > 0), 0)::DOUBLE AS gross_revision
FROM compared
GROUP BY ALL
