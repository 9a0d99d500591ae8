-- uses: gated_files
WITH loaded AS (FROM gated_files WHERE kind = 'market' AND newest AND source_id IS NOT NULL),
stored AS (
    SELECT * EXCLUDE (id, loaded_at) FROM stored_indicators ANTI JOIN loaded USING (source_code)
    UNION ALL
    SELECT source_id, source_code, country_name, country_code, indicator_code, indicator_label, respondent_type,
           try_cast(value_pct::VARCHAR AS DECIMAL(5, 2)), try_cast(global_avg_pct::VARCHAR AS DECIMAL(5, 2)),
           page_number, extraction_note
    FROM loaded JOIN market_rows USING (delivery_id)
)
SELECT *, try_cast(value_pct - global_avg_pct AS DECIMAL(5, 2)) AS deviation_pp FROM stored
