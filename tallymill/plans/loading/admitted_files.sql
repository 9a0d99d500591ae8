-- uses: gated_files
-- As gated_files, but the market files of a new source are sound only from the first that describes it.
WITH judged AS (
    SELECT g.* EXCLUDE (sound, newest), g.sound AND (g.kind != 'market' OR source_id IS NOT NULL OR bool_or(
               g.sound AND source_name IS NOT NULL AND edition IS NOT NULL AND survey_year IS NOT NULL) OVER sent) AS sound
    FROM gated_files g JOIN deliveries USING (delivery_id)
    WINDOW sent AS (PARTITION BY g.kind, g.source_code ORDER BY g.delivered_at, delivery_id)
)
SELECT *, sound AND row_number() OVER (
           PARTITION BY kind, source_code, sound ORDER BY delivered_at DESC, delivery_id DESC) = 1 AS newest
FROM judged
