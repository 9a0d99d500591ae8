WITH files AS (SELECT delivery_id FROM deliveries WHERE kind = 'market'),
expected AS (
    SELECT delivery_id, 'country' AS dimension, country_code AS code FROM files, markets
    UNION ALL
    SELECT delivery_id, 'indicator', indicator_code FROM files, indicator_rules
), found AS (
    SELECT delivery_id, 'country' AS dimension, country_code AS code FROM files JOIN market_rows USING (delivery_id)
    UNION ALL
    SELECT delivery_id, 'indicator', indicator_code FROM files JOIN market_rows USING (delivery_id)
)
SELECT *, 'missing' AS finding, 0::BIGINT AS n_rows FROM expected ANTI JOIN found USING (delivery_id, dimension, code)
UNION ALL
SELECT *, 'extra', count(*) FROM found ANTI JOIN expected USING (delivery_id, dimension, code)
WHERE code IS NOT NULL GROUP BY ALL
