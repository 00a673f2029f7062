-- Whether one of the cells is neither null nor of its type in column_types.
list_contains([
    cell IS NULL OR CASE column_types[i]
        WHEN 'bigint' THEN regexp_full_match(cell, '-?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
        WHEN 'int' THEN regexp_full_match(cell, '-?[0-9]+') AND TRY_CAST(cell AS INT) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
            AND isfinite(TRY_CAST(cell AS DOUBLE)) IS TRUE
        WHEN 'date' THEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND (year(TRY_CAST(cell AS DATE)) > 0) IS TRUE
        WHEN 'boolean' THEN lower(cell) IN ('true', 'false')
        ELSE true
    END
    FOR cell, i IN cells
], false)
