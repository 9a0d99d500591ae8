WITH cells AS (
    FROM (SELECT 'deliveries' AS input_table, delivery_id AS file_id, COLUMNS(*)::VARCHAR FROM deliveries)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (input_table, file_id))))
    UNION ALL
    FROM (SELECT 'market_rows' AS input_table, delivery_id AS file_id, COLUMNS(*)::VARCHAR FROM market_rows)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (input_table, file_id))))
    UNION ALL
    FROM (SELECT 'global_rows' AS input_table, delivery_id AS file_id, COLUMNS(*)::VARCHAR FROM global_rows)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (input_table, file_id))))
), input_columns AS (
    SELECT 'deliveries' AS input_table, column_name FROM (DESCRIBE deliveries)
    UNION ALL SELECT 'market_rows', column_name FROM (DESCRIBE market_rows)
    UNION ALL SELECT 'global_rows', column_name FROM (DESCRIBE global_rows)
), tested AS (
    SELECT *, file_id IS NOT NULL AND value IS NULL AND NOT is_nullable AS missing,
           NOT list_contains(allowed_values, value) AS not_allowed,
           CASE WHEN data_type LIKE '%CHAR(%' THEN length(value) > regexp_extract(data_type, '[0-9]+')::INTEGER
                WHEN data_type = 'DECIMAL(5,2)' THEN abs(value::DOUBLE) >= 999.995 END AS too_wide
    FROM data_dictionary JOIN input_columns USING (input_table, column_name)
    LEFT JOIN cells USING (input_table, column_name)
)
SELECT table_name, column_name, input_table, count(file_id) AS n_rows, count(*) FILTER (missing) AS n_null,
       count(*) FILTER (not_allowed) AS n_not_allowed, count(*) FILTER (too_wide) AS n_too_wide,
       count(DISTINCT file_id) FILTER (missing OR not_allowed OR too_wide) AS n_deliveries
FROM tested GROUP BY ALL
