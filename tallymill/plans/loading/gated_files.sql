-- uses: load_gates
-- Market and global files: whether they are free of faults, and the last such file of each source.
SELECT delivery_id, kind, source_code, source_id, delivered_at, n_rows,
       n_missing_columns + n_real_nulls + n_out_of_range + n_duplicates = 0 AS sound,
       sound AND row_number() OVER (
           PARTITION BY kind, source_code, sound ORDER BY delivered_at DESC, delivery_id DESC) = 1 AS newest
FROM load_gates JOIN deliveries USING (delivery_id, kind)
