-- uses: admitted_files
-- The market store once every market file has been offered.
WITH loaded AS (FROM admitted_files WHERE kind = 'market' AND newest)
SELECT source_code, country_code, indicator_code, value_pct, extraction_note
FROM loaded JOIN market_rows USING (delivery_id)
UNION ALL
SELECT source_code, country_code, indicator_code, value_pct, extraction_note
FROM stored_indicators ANTI JOIN loaded USING (source_code)
