-- uses: judged_rows
SELECT delivery_id, count(*) AS n_rows, count(*) FILTER (real_null) AS n_real_nulls,
       count(*) FILTER (value_out_of_range) AS n_out_of_range, count(*) FILTER (outlier) AS n_outliers,
       count(*) FILTER (after_first) AS n_repeats, bool_or(real_null OR value_out_of_range OR after_first) AS blocked
FROM judged_rows GROUP BY ALL
