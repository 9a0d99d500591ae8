-- uses: breakdown_spread
WITH newest AS (
    SELECT source_code, arg_max(delivery_id, (delivered_at, delivery_id)) AS global_id
    FROM deliveries WHERE kind = 'global' GROUP BY ALL
), figures AS (
    SELECT source_code, kind, s.indicator_code, n_segments, low_pct, high_pct, arg_min(value_pct, line_no) AS global_pct
    FROM breakdown_spread s
    JOIN newest USING (source_code)
    LEFT JOIN global_rows g ON g.delivery_id = global_id AND g.indicator_code = 'global_' || s.indicator_code
    GROUP BY ALL
)
SELECT *, CASE WHEN global_pct IS NULL OR n_segments = 1 THEN 'incomparable'
               WHEN global_pct::VARCHAR::DECIMAL(38, 2) BETWEEN low_pct AND high_pct THEN 'within'
               ELSE 'outside' END AS finding
FROM figures
