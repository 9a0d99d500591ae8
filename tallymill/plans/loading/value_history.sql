WITH sent AS (
    SELECT source_code, country_code, indicator_code, value_pct, delivery_id, delivered_at
    FROM market_rows JOIN deliveries USING (delivery_id)
    WHERE kind = 'market' AND country_code IS NOT NULL AND indicator_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id, country_code, indicator_code ORDER BY line_no) = 1
), changes AS (
    FROM sent
    WINDOW files AS (PARTITION BY source_code, country_code, indicator_code ORDER BY delivered_at, delivery_id)
    QUALIFY row_number() OVER files = 1 OR value_pct IS DISTINCT FROM lag(value_pct) OVER files
)
SELECT source_code, country_code, indicator_code, (row_number() OVER versions)::INTEGER AS version_no, value_pct,
       delivery_id, delivered_at AS valid_from, lead(delivered_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY source_code, country_code, indicator_code ORDER BY delivered_at, delivery_id)
