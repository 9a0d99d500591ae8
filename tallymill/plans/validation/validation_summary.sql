-- uses: judged_rows, validation_issues
WITH figures AS (
    SELECT delivery_id, count(value_pct) FILTER (expected) AS n_filled,
           count(*) FILTER (expected AND marked) AS n_marked,
           count(*) FILTER (expected AND real_null) AS n_real_nulls,
           100 * n_filled / (SELECT count(*) FROM markets, indicator_rules) AS coverage_pct,
           count(*) FILTER (repeated_key) AS n_duplicate_rows, count(*) FILTER (outlier) AS n_outliers
    FROM deliveries
    LEFT JOIN judged_rows USING (delivery_id)
    LEFT JOIN (SELECT indicator_code, true AS expected FROM indicator_rules) USING (indicator_code)
    WHERE kind = 'market' GROUP BY delivery_id
)
SELECT figures.*, count(*) FILTER (status = 'FOUT') AS n_errors,
       count(*) FILTER (status = 'WAARSCHUWING') AS n_warnings, count(*) FILTER (status = 'FOUT') = 0 AS ready
FROM figures LEFT JOIN validation_issues USING (delivery_id)
GROUP BY ALL
