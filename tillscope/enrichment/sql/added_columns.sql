-- The columns that enrichment adds to sales s from features f and store details d.
coalesce(f.temperature, 0) AS temperature,
coalesce(f.fuel_price, 0) AS fuel_price,
coalesce(f.markdown1, 0) AS markdown1,
coalesce(f.markdown2, 0) AS markdown2,
coalesce(f.markdown3, 0) AS markdown3,
coalesce(f.markdown4, 0) AS markdown4,
coalesce(f.markdown5, 0) AS markdown5,
coalesce(f.cpi, 0) AS cpi,
coalesce(f.unemployment, 0) AS unemployment,
d.store_type,
d.store_size,
year(s.week_date)::INT AS sales_year,
month(s.week_date)::INT AS sales_month,
weekofyear(s.week_date)::INT AS week_of_year,
coalesce(f.markdown1, 0) + coalesce(f.markdown2, 0) + coalesce(f.markdown3, 0)
    + coalesce(f.markdown4, 0) + coalesce(f.markdown5, 0) AS markdown_total
