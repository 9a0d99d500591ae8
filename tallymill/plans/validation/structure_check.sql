WITH headers AS (
    SELECT delivery_id,
           ['country_name', 'country_code', 'indicator_code', 'indicator_label', 'respondent_type', 'value_pct',
            'global_avg_pct', 'page_number', 'extraction_note'] AS required,
           coalesce([c.name FOR c IN file_columns IF c.name IS NOT NULL], []) AS names,
           coalesce([c.name FOR c IN file_columns IF c.dtype = 'float'], []) AS floats
    FROM deliveries WHERE kind = 'market'
), facts AS (
    SELECT delivery_id,
           [n FOR n IN required IF NOT list_contains(names, n)] AS missing_columns,
           list_sort(list_distinct([n FOR n IN names IF NOT list_contains(required, n)])) AS extra_columns,
           list_has_all(floats, ['value_pct', 'global_avg_pct']) AS types_ok,
           (SELECT count(*) FROM market_rows r WHERE r.delivery_id = headers.delivery_id) AS n_rows,
           (SELECT count(*) FROM markets, indicator_rules) AS n_expected
    FROM headers
)
SELECT *, CASE WHEN len(missing_columns) > 0 THEN 'FOUT' WHEN NOT types_ok THEN 'WAARSCHUWING' ELSE 'OK' END AS status
FROM facts
