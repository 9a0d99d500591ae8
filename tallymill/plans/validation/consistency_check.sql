WITH cells AS (
    SELECT delivery_id, country_code, indicator_code AS code, avg(value_pct) AS value
    FROM market_rows WHERE country_code IS NOT NULL AND value_pct IS NOT NULL GROUP BY ALL
), demands AS (
    SELECT delivery_id, indicator_code, comparison.other_code, comparison.op
    FROM (SELECT DISTINCT delivery_id FROM market_rows),
         (SELECT indicator_code, unnest(comparisons) AS comparison FROM indicator_rules)
), violations AS (
    SELECT d.*, l.country_code, l.value AS left_value, r.value AS right_value
    FROM demands d
    JOIN cells l ON l.delivery_id = d.delivery_id AND l.code = d.indicator_code
    JOIN cells r ON r.delivery_id = d.delivery_id AND r.code = d.other_code AND r.country_code = l.country_code
    WHERE NOT if(op = '>', l.value > r.value, l.value < r.value)
)
SELECT d.delivery_id, d.indicator_code, d.other_code, country_code, d.op,
       CASE WHEN country_code IS NOT NULL THEN 'violated'
            WHEN EXISTS (FROM cells c WHERE c.delivery_id = d.delivery_id AND code = d.indicator_code)
             AND EXISTS (FROM cells c WHERE c.delivery_id = d.delivery_id AND code = d.other_code) THEN 'ok'
            ELSE 'cannot_check' END AS outcome,
       left_value, right_value
FROM demands d LEFT JOIN violations USING (delivery_id, indicator_code, other_code)
