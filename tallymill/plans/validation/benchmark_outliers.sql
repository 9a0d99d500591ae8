SELECT delivery_id, line_no, country_code, indicator_code, page_number, value_pct, global_avg_pct,
       abs(value_pct - global_avg_pct) AS difference_pp, if(value_pct > global_avg_pct, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY delivery_id ORDER BY difference_pp DESC, line_no))::INTEGER AS outlier_no
FROM market_rows
WHERE difference_pp > 25
