WITH newest AS (
    SELECT source_code, arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id
    FROM deliveries WHERE kind = 'market' GROUP BY ALL
), sent AS (
    SELECT source_code, country_code, indicator_code, line_no, value_pct::VARCHAR::DECIMAL(38, 2)::DOUBLE AS new_pct
    FROM market_rows JOIN newest USING (delivery_id)
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_code, country_code, indicator_code ORDER BY line_no) = 1
), stored AS (
    SELECT source_code, country_code, indicator_code, id, value_pct::DOUBLE AS old_pct FROM stored_indicators
    QUALIFY row_number() OVER (PARTITION BY source_code, country_code, indicator_code ORDER BY id) = 1
)
SELECT source_code, country_code, indicator_code, delivery_id,
       CASE WHEN id IS NULL THEN 'added' WHEN line_no IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       old_pct, new_pct
FROM (FROM sent FULL JOIN stored USING (source_code, country_code, indicator_code)) JOIN newest USING (source_code)
WHERE id IS NULL OR line_no IS NULL OR old_pct IS DISTINCT FROM new_pct
