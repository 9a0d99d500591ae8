-- uses: gated_files
SELECT delivery_id, source_code, if(delivered_at < TIMESTAMPTZ '2026-04-01 00:00:00+00', 1, 2) AS run_no,
       if(sound, 'loaded', 'refused') AS outcome,
       if(sound, coalesce(lag(n_rows) OVER sent, n_exported, 0), 0) AS n_deleted,
       if(sound, n_rows, 0) AS n_inserted
FROM gated_files
LEFT JOIN (SELECT source_code, count(*) AS n_exported FROM stored_indicators GROUP BY ALL) USING (source_code)
WHERE kind = 'market'
WINDOW sent AS (PARTITION BY source_code, sound ORDER BY delivered_at, delivery_id)
