WITH flags AS (
    SELECT store, date_trunc('week', week_date)::DATE AS holiday, bool_or(is_holiday) AS flag
    FROM store_week_features
    GROUP BY ALL
), chain AS (
    SELECT holiday, avg(flag::INT) > 0.5 AS usual_flag FROM flags GROUP BY ALL
), holidays AS (
    SELECT store, holiday
    FROM (SELECT * FROM (SELECT DISTINCT store FROM dept_week_sales), chain) LEFT JOIN flags USING (store, holiday)
    WHERE coalesce(flag, usual_flag)
), calendar AS (
    SELECT store, week_date, (first(days ORDER BY abs(days), days) / 7)::INT AS distance
    FROM (
        SELECT store, week_date, date_trunc('week', week_date)::DATE - holiday AS days
        FROM (SELECT DISTINCT store, week_date FROM dept_week_sales) JOIN holidays USING (store)
    )
    GROUP BY ALL
), placed AS (
    SELECT
        dept,
        weekly_sales::DECIMAL(28, 6) AS amount,
        CASE WHEN abs(distance) <= 2 THEN distance END AS weeks_from_holiday
    FROM dept_week_sales LEFT JOIN calendar USING (store, week_date)
    WHERE weekly_sales IS NOT NULL
), far AS (
    SELECT dept, avg(amount) AS usual FROM placed WHERE weeks_from_holiday IS NULL GROUP BY ALL HAVING usual > 0
)
SELECT
    dept,
    weeks_from_holiday,
    count(*) AS total_records,
    avg(amount) AS avg_weekly_sales,
    avg(amount) / max(usual) AS sales_index
FROM placed LEFT JOIN far USING (dept)
WHERE weeks_from_holiday IS NOT NULL
GROUP BY ALL
