WITH newest AS (
    SELECT source_code,
           arg_max(delivery_id, (delivered_at, delivery_id)) FILTER (kind = 'market') AS market_id,
           arg_max(delivery_id, (delivered_at, delivery_id)) FILTER (kind = 'global') AS global_id
    FROM deliveries GROUP BY ALL
), figures AS (
    SELECT source_code, m.indicator_code, arg_min(m.global_avg_pct, m.line_no) AS market_pct,
           arg_min(g.value_pct, g.line_no) AS global_pct
    FROM newest
    JOIN market_rows m ON m.delivery_id = market_id
    LEFT JOIN global_rows g ON g.delivery_id = global_id AND g.indicator_code = 'global_' || m.indicator_code
    WHERE global_id IS NOT NULL AND m.indicator_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, market_pct - global_pct AS difference_pp,
       CASE WHEN difference_pp IS NULL THEN 'incomparable' WHEN difference_pp = 0 THEN 'agrees'
            ELSE 'differs' END AS finding
FROM figures
