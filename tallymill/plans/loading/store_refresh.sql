-- uses: admitted_files, loaded_market_rows
WITH states AS (
    SELECT source_code,
           CASE WHEN source_code IN (SELECT source_code FROM stored_sources) THEN 'stored'
                WHEN source_code IN (SELECT source_code FROM admitted_files WHERE kind = 'market' AND sound) THEN 'new'
                ELSE 'unknown' END AS source_state
    FROM (SELECT source_code FROM stored_sources UNION SELECT source_code FROM admitted_files)
), files AS (
    SELECT *, newest AND source_state != 'unknown' AS loaded FROM states LEFT JOIN admitted_files USING (source_code)
)
SELECT source_code, source_state,
       max(delivery_id) FILTER (loaded AND kind = 'market') AS market_delivery_id,
       max(delivery_id) FILTER (loaded AND kind = 'global') AS global_delivery_id,
       coalesce(max(n_stored), 0) AS n_market_rows,
       coalesce(max(n_rows) FILTER (loaded AND kind = 'global'), 0) AS n_global_rows,
       count(delivery_id) FILTER (NOT sound OR source_state = 'unknown') AS n_refused
FROM files
LEFT JOIN (SELECT source_code, count(*) AS n_stored FROM loaded_market_rows GROUP BY ALL) USING (source_code)
GROUP BY ALL
