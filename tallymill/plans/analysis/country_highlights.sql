WITH usable AS (
    SELECT *, (value_pct - global_avg_pct)::DECIMAL(5, 2) AS deviation_pp,
           if(deviation_pp > 0, 'up', 'down') AS direction
    FROM stored_indicators WHERE value_pct BETWEEN 0 AND 100 AND global_avg_pct BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY source_id, country_code, indicator_code ORDER BY id) = 1
)
SELECT source_id, country_code, direction, (row_number() OVER furthest_first)::INTEGER AS place_no,
       indicator_code, value_pct, deviation_pp
FROM usable
WINDOW furthest_first AS (
    PARTITION BY source_id, country_code, direction ORDER BY abs(deviation_pp) DESC, indicator_code)
QUALIFY place_no <= 3
