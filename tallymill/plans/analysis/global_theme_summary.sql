SELECT delivery_id, theme, count(*) AS n_rows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY delivery_id) AS share_pct,
       (rank() OVER (PARTITION BY delivery_id ORDER BY count(*) DESC))::INTEGER AS theme_rank,
       count(change) AS n_with_change, count(*) FILTER (change > 0) AS n_up, count(*) FILTER (change < 0) AS n_down,
       first(indicator_code ORDER BY abs(change) DESC, line_no) FILTER (change IS NOT NULL) AS top_mover,
       first(change ORDER BY abs(change) DESC, line_no) FILTER (change IS NOT NULL) AS top_change_pp
FROM (SELECT *, value_pct - year_prev_pct AS change FROM global_rows)
GROUP BY delivery_id, theme
