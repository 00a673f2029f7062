SELECT
    store, store_type,
    (CASE WHEN store_type IS NULL THEN len(slot_types) ELSE list_position(slot_types, store_type) - 1 END)::INT
        AS type_index,
    [(slot IS NOT DISTINCT FROM store_type)::DOUBLE FOR slot IN slot_types] AS type_slots
FROM (
    SELECT
        *,
        (
            SELECT coalesce(list(store_type ORDER BY frequency DESC, store_type), [])
            FROM (SELECT store_type, count(*) AS frequency FROM stores WHERE store_type IS NOT NULL GROUP BY store_type)
        ) AS slot_types
    FROM stores
)
