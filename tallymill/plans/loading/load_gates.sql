-- uses: judged_rows, structure_check
WITH counts AS (
    SELECT delivery_id, len(missing_columns)::INTEGER AS n_missing_columns, count(line_no) AS n_rows,
           count(*) FILTER (real_null) AS n_real_nulls, count(*) FILTER (value_out_of_range) AS n_out_of_range,
           count(*) FILTER (repeated_key) AS n_duplicates
    FROM structure_check LEFT JOIN judged_rows USING (delivery_id) GROUP BY ALL
    UNION ALL
    SELECT delivery_id,
           5 - len(list_intersect(coalesce([c.name FOR c IN file_columns], []),
               ['theme', 'indicator_code', 'indicator_label', 'respondent_type', 'value_pct']))::INTEGER,
           count(line_no), 0, count(*) FILTER (value_pct NOT BETWEEN 0 AND 100),
           count(line_no) - count(DISTINCT [indicator_code]) FILTER (line_no IS NOT NULL)
    FROM deliveries LEFT JOIN global_rows USING (delivery_id) WHERE kind = 'global' GROUP BY 1, 2
)
SELECT delivery_id, kind, counts.* EXCLUDE (delivery_id), source_id,
       n_missing_columns + n_real_nulls + n_out_of_range + n_duplicates = 0
           AND (kind = 'market' OR source_id IS NOT NULL) AS passed
FROM counts JOIN deliveries USING (delivery_id)
LEFT JOIN (SELECT source_code, min(id) AS source_id FROM stored_sources GROUP BY ALL) USING (source_code)
