-- uses: market_load, loaded_market_rows
WITH held AS (
    SELECT source_code, delivery_id, country_code, indicator_code,
           is_row AND value_pct IS NULL AND NOT starts_with(coalesce(extraction_note, ''), 'not in RM') AS real_null
    FROM market_load FULL JOIN (SELECT *, true AS is_row FROM loaded_market_rows) USING (source_code)
), lists AS (
    SELECT source_code, delivery_id, coalesce(bool_or(real_null), false) AS flagged,
           list_sort(list_distinct(list(if(real_null, indicator_code, NULL)))) AS null_indicators,
           list_sort(list_distinct(list(country_code))) AS countries, list_distinct(list(indicator_code)) AS indicators
    FROM held GROUP BY ALL
)
SELECT source_code, delivery_id, flagged, null_indicators,
       list_filter(countries, lambda code: NOT list_contains(all_countries, code)) AS unexpected_countries,
       list_filter(all_countries, lambda code: NOT list_contains(countries, code)) AS missing_countries,
       list_filter(all_indicators, lambda code: NOT list_contains(indicators, code)) AS missing_indicators
FROM lists,
     (SELECT list(country_code ORDER BY country_code) AS all_countries FROM markets),
     (SELECT list(indicator_code ORDER BY indicator_code) AS all_indicators FROM indicator_rules)
