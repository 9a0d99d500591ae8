-- uses: market_extract
WITH counts AS (
    SELECT delivery_id, indicator_code,
           count(DISTINCT country_code) FILTER (value_pct IS NOT NULL) AS n_filled,
           count(*) FILTER (starts_with(extraction_note, 'not in RM')) AS n_marked
    FROM (SELECT delivery_id, indicator_code FROM deliveries, indicator_rules WHERE kind = 'report')
    LEFT JOIN market_extract USING (delivery_id, indicator_code)
    GROUP BY ALL
)
SELECT counts.*, n_markets - n_filled AS n_missing,
       CASE WHEN n_filled = 0 THEN 'empty' WHEN n_filled = n_markets THEN 'full' ELSE 'partial' END AS coverage
FROM counts, (SELECT count(*) AS n_markets FROM markets)
