-- uses: gated_files
SELECT source_id, grouping(theme) = 1 AS is_total, theme, delivery_id, count(line_no) AS n_rows,
       count(previous) AS n_with_previous, count(previous) FILTER (value_pct IS NOT NULL) AS n_with_change
FROM gated_files
LEFT JOIN (SELECT *, try_cast(year_prev_pct::VARCHAR AS DECIMAL(5, 2)) AS previous FROM global_rows) USING (delivery_id)
WHERE kind = 'global' AND newest AND source_id IS NOT NULL
GROUP BY source_id, delivery_id, ROLLUP (theme)
HAVING grouping(theme) = 1 OR count(line_no) > 0
