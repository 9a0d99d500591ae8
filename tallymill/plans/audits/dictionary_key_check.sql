-- The keys that the sample dictionary declares for the two exported tables.
SELECT 'stored_sources' AS table_name, 'id' AS column_name, 'repeated' AS fault, id::VARCHAR AS key_value,
       count(*) AS n_rows
FROM stored_sources GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'stored_sources', 'source_code', 'repeated', source_code, count(*)
FROM stored_sources GROUP BY source_code HAVING count(*) > 1
UNION ALL
SELECT 'stored_indicators', 'id', 'repeated', id::VARCHAR, count(*)
FROM stored_indicators GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'stored_indicators', 'source_id', 'no_parent', source_id::VARCHAR, count(*)
FROM stored_indicators WHERE source_id NOT IN (SELECT id FROM stored_sources) GROUP BY source_id
