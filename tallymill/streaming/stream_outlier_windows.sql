SELECT to_timestamp((floor(epoch(delivered_at) / 86400) - days_back) * 86400) AS window_start, indicator_code,
       count(*) AS n_compared, count(*) FILTER (abs(value_pct - global_avg_pct) > 25) AS n_outliers,
       100 * n_outliers / n_compared AS outlier_pct
FROM market_rows JOIN deliveries USING (delivery_id), range(7) AS offsets(days_back)
WHERE indicator_code IS NOT NULL AND value_pct IS NOT NULL AND global_avg_pct IS NOT NULL
GROUP BY 1, 2
