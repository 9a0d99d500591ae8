SELECT coalesce(s.id, r.source_id) AS source_id, s.id IS NOT NULL AS has_source, s.source_code, count(r.id) AS n_rows,
       count(r.id) FILTER ((r.source_code = s.source_code) IS NOT TRUE) AS n_code_mismatch,
       count(*) FILTER (copy_no = 2) AS n_repeated_cells, count(DISTINCT country_code) AS n_countries,
       count(DISTINCT country_code) = max(n_markets) AS markets_agree
FROM stored_sources s
FULL JOIN (
    SELECT *, row_number() OVER (PARTITION BY source_id, country_code, indicator_code) AS copy_no FROM stored_indicators
) r ON r.source_id = s.id
GROUP BY 1, 2, 3
