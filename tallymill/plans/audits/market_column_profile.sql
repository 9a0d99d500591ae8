WITH market_columns AS (SELECT * EXCLUDE (delivery_id, line_no) FROM market_rows),
cells AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS n_alike
    FROM (SELECT COLUMNS(*)::VARCHAR FROM market_columns) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(n_alike) AS n_rows, count(value) AS n_filled,
       100 * n_filled / nullif(n_rows, 0) AS filled_pct,
       count(DISTINCT value) AS n_distinct, coalesce(max(n_alike), 0) AS top_count,
       if(column_type = 'VARCHAR', count(*) FILTER (value = ''), NULL) AS n_empty,
       if(column_type = 'VARCHAR', max(length(value)), NULL)::INTEGER AS max_length
FROM (DESCRIBE SELECT * EXCLUDE (delivery_id, line_no) FROM market_rows) LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type
