-- uses: judged_rows
SELECT delivery_id, line_no, country_code, indicator_code, value_pct,
       real_null, value_out_of_range, benchmark_out_of_range, repeated_key, after_first
FROM judged_rows
WHERE real_null OR value_out_of_range OR benchmark_out_of_range OR repeated_key
