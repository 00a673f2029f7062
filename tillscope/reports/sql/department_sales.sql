-- Rounded sales per store and department, with the department's dense rank in its store.
SELECT
    store, store_type, dept,
    round(sum(amount), 2) AS total,
    (dense_rank() OVER (PARTITION BY store ORDER BY round(sum(amount), 2) DESC NULLS LAST))::INT AS place
FROM ({{report_rows}})
GROUP BY store, store_type, dept
