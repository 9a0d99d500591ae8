-- uses: breakdown_load
WITH newest AS (
    SELECT source_code, arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id
    FROM deliveries GROUP BY source_code, kind
)
SELECT source_code, kind, indicator_code, count(*) AS n_segments,
       first(segment ORDER BY value_pct DESC, segment) AS high_segment, max(value_pct) AS high_pct,
       first(segment ORDER BY value_pct, segment) AS low_segment, min(value_pct) AS low_pct,
       (max(value_pct) - min(value_pct))::DECIMAL(5, 2) AS spread_pp
FROM breakdown_load JOIN newest USING (delivery_id)
WHERE outcome = 'accepted' AND value_pct IS NOT NULL
GROUP BY ALL
