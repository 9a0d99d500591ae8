-- uses: judged_rows
WITH grid AS (
    SELECT delivery_id, country_code, indicator_code,
           list_contains(absent_in, country_code) OR NOT list_contains(only_in, country_code) AS not_asked
    FROM deliveries, markets, indicator_rules WHERE kind = 'market'
)
SELECT delivery_id, country_code, indicator_code, count(line_no) AS n_rows,
       CASE WHEN n_rows = 0 THEN 'no_row' WHEN bool_or(real_null) THEN 'real_null'
            WHEN not_asked THEN 'not_asked' ELSE 'not_reported' END AS reason
FROM grid LEFT JOIN judged_rows USING (delivery_id, country_code, indicator_code)
GROUP BY delivery_id, country_code, indicator_code, not_asked
HAVING count(value_pct) = 0
