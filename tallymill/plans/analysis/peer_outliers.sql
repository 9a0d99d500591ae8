WITH hundredths AS (
    SELECT *, (100 * value_pct)::INTEGER AS value FROM stored_indicators WHERE value_pct IS NOT NULL
), centred AS (
    SELECT *, median(value) OVER (PARTITION BY source_id, indicator_code) AS middle FROM hundredths
), spread AS (
    SELECT *, median(abs(value - middle)) OVER peers AS mad, count(*) OVER peers AS n_peers
    FROM centred WINDOW peers AS (PARTITION BY source_id, indicator_code)
)
SELECT id, source_id, country_code, indicator_code, value_pct, middle / 100 AS median_pct, mad / 100 AS mad_pp
FROM spread WHERE n_peers >= 5 AND mad > 0 AND abs(value - middle) > 5 * mad
