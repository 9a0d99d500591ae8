-- Market rows with the tests that several checks share.
SELECT *, starts_with(coalesce(extraction_note, ''), 'not in RM') AS marked,
       value_pct IS NULL AND NOT marked AS real_null,
       (value_pct NOT BETWEEN 0 AND 100) IS TRUE AS value_out_of_range,
       (global_avg_pct NOT BETWEEN 0 AND 100) IS TRUE AS benchmark_out_of_range,
       (abs(value_pct - global_avg_pct) > 25) IS TRUE AS outlier,
       count(*) OVER (PARTITION BY delivery_id, country_code, indicator_code) > 1 AS repeated_key,
       row_number() OVER (PARTITION BY delivery_id, country_code, indicator_code ORDER BY line_no) > 1 AS after_first
FROM market_rows
