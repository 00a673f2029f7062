WITH known AS (
    SELECT *, list_sum([greatest(m, 0) FOR m IN [markdown1, markdown2, markdown3, markdown4, markdown5]]) AS spent
    FROM ({{report_rows}})
    WHERE amount IS NOT NULL
), usual AS (
    SELECT store, is_holiday, avg(amount) AS mean FROM known WHERE spent = 0 GROUP BY ALL
), weeks AS (
    SELECT
        store, store_type, week_date, is_holiday, markdown1, markdown2, markdown3, markdown4, markdown5, spent,
        sum(amount - mean) AS extra
    FROM known JOIN usual USING (store, is_holiday)
    WHERE spent > 0
    GROUP BY ALL
)
SELECT
    store_type, markdown_kind,
    count(*) AS promotion_weeks,
    round(sum(given::DECIMAL(28, 6)), 2)::DOUBLE AS total_markdown,
    round(sum(extra * given / spent)) AS extra_sales,
    round(sum(extra * given / spent) / sum(given), 4) AS return_per_unit
FROM weeks UNPIVOT (given FOR markdown_kind IN (markdown1, markdown2, markdown3, markdown4, markdown5))
WHERE given > 0
GROUP BY ALL
