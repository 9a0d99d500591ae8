WITH judged AS (
    SELECT i.*, s.id IS NULL AS orphan, s.source_code AS true_code,
           first_value(i.id) OVER cell AS survivor, first_value(value_pct) OVER cell AS surviving_pct
    FROM stored_indicators i LEFT JOIN stored_sources s ON s.id = i.source_id
    WINDOW cell AS (PARTITION BY source_id, country_code, indicator_code ORDER BY value_pct IS NULL, i.id)
)
SELECT id, source_id, if(orphan, source_code, true_code) AS source_code, country_code, indicator_code, value_pct,
       NOT orphan AND judged.source_code IS DISTINCT FROM true_code AS code_mended,
       CASE WHEN orphan THEN 'orphan' WHEN id = survivor THEN 'kept'
            WHEN value_pct IS NOT DISTINCT FROM surviving_pct THEN 'copy' ELSE 'conflict' END AS outcome,
       if(orphan, NULL, survivor) AS kept_id
FROM judged
