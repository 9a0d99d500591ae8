-- uses: admitted_files, loaded_market_rows
WITH sources AS (
    SELECT source_code, delivery_id, if(delivery_id IS NULL, 0, coalesce(n_exported, 0)) AS n_deleted
    FROM (SELECT DISTINCT source_code FROM stored_sources)
    FULL JOIN (FROM admitted_files WHERE kind = 'market' AND newest) USING (source_code)
    LEFT JOIN (SELECT source_code, count(*) AS n_exported FROM stored_indicators GROUP BY ALL) USING (source_code)
)
SELECT source_code, delivery_id, n_deleted, count(marked) AS n_rows, count(DISTINCT country_code) AS n_countries,
       count(DISTINCT indicator_code) AS n_indicators, count(value_pct) AS n_filled,
       count(*) FILTER (marked) AS n_marked, count(*) FILTER (value_pct IS NULL AND NOT marked) AS n_real_nulls
FROM sources
LEFT JOIN (SELECT *, starts_with(coalesce(extraction_note, ''), 'not in RM') AS marked FROM loaded_market_rows)
    USING (source_code)
GROUP BY ALL
