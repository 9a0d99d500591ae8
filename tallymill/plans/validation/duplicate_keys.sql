SELECT delivery_id, country_code, indicator_code, count(*) AS n_rows, min(line_no) AS first_line,
       max(line_no) AS last_line, min(value_pct) AS min_value, max(value_pct) AS max_value,
       count(DISTINCT [value_pct]) > 1 AS conflicting
FROM market_rows
WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
