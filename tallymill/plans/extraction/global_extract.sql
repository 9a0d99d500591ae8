-- The difference is rounded in its shortest decimal form.
WITH sound AS (
    SELECT delivery_id FROM global_rows GROUP BY ALL
    HAVING count(DISTINCT indicator_code) = count(*) AND count(*) FILTER (value_pct BETWEEN 0 AND 100) = count(*)
), scaled AS (
    SELECT *, (value_pct - year_prev_pct)::VARCHAR::DECIMAL(35, 20) * 100 AS hundredths
    FROM global_rows SEMI JOIN sound USING (delivery_id)
)
SELECT * EXCLUDE (hundredths),
       if(abs(hundredths) % 2 = 0.5, trunc(hundredths), round(hundredths))::DOUBLE / 100 AS change_pp
FROM scaled
