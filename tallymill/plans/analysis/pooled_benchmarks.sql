-- uses: stored_cells
WITH weighted AS (
    SELECT *, CASE WHEN starts_with(indicator_code, 'talent_') THEN n_talent
                   WHEN starts_with(indicator_code, 'employer_') THEN n_employers END AS weight
    FROM stored_cells JOIN stored_sources ON id = source_id
)
SELECT survey_year, country_code, indicator_code, count(*) AS n_sources, sum(weight)::BIGINT AS total_weight,
       sum(weight * value_pct) / sum(weight) AS pooled_pct, min(value_pct) AS min_pct, max(value_pct) AS max_pct
FROM weighted WHERE weight > 0 GROUP BY ALL
