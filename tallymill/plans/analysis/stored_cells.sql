-- The exact mean of each source's rows for one country and indicator.
SELECT source_id, country_code, indicator_code, (100 * sum(value_pct))::BIGINT / (100 * count(*)) AS value_pct,
       avg(value_pct - global_avg_pct) AS deviation_pp
FROM stored_indicators WHERE value_pct IS NOT NULL
GROUP BY source_id, country_code, indicator_code
