-- uses: judged_rows
WITH grid AS (
    SELECT delivery_id, indicator_code, coalesce(known_gaps, 0) AS known_gaps
    FROM deliveries, indicator_rules WHERE kind = 'market'
)
SELECT delivery_id, indicator_code, count(value_pct) AS n_filled, count(*) FILTER (marked) AS n_marked,
       count(*) FILTER (real_null) AS n_real_nulls,
       coalesce(list_sort(list_distinct(list(country_code) FILTER (real_null))), []) AS null_countries, known_gaps,
       CASE WHEN n_real_nulls > 0 THEN 'FOUT' WHEN n_marked > known_gaps THEN 'WAARSCHUWING' ELSE 'OK' END AS status
FROM grid LEFT JOIN judged_rows USING (delivery_id, indicator_code)
GROUP BY delivery_id, indicator_code, known_gaps
