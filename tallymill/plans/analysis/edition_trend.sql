WITH years AS (
    SELECT source_name, country_code, indicator_code, survey_year, avg(value_pct) AS value_pct
    FROM stored_indicators JOIN stored_sources ON stored_sources.id = source_id
    WHERE value_pct IS NOT NULL GROUP BY ALL
)
SELECT *, lag(survey_year) OVER by_year AS previous_year, lag(value_pct) OVER by_year AS previous_pct,
       value_pct - previous_pct AS change_pp
FROM years WINDOW by_year AS (PARTITION BY source_name, country_code, indicator_code ORDER BY survey_year)
