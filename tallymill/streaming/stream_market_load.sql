-- uses: gated_files
WITH files AS (
    SELECT source_code, count(*) FILTER (sound) AS n_passed, count(*) FILTER (NOT sound) AS n_refused,
           max(delivery_id) FILTER (newest) AS delivery_id
    FROM gated_files WHERE kind = 'market' GROUP BY source_code
), stored AS (
    SELECT source_code, value_pct FROM files JOIN market_rows USING (delivery_id)
    UNION ALL
    SELECT source_code, value_pct FROM files JOIN stored_indicators USING (source_code) WHERE delivery_id IS NULL
)
SELECT files.*, count(stored.source_code) AS n_rows, count(value_pct) AS n_filled
FROM files LEFT JOIN stored ON stored.source_code = files.source_code
GROUP BY ALL
