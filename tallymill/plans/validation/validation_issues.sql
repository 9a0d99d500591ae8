-- uses: judged_rows, structure_check, member_check, indicator_coverage, duplicate_keys, consistency_check
-- The issues of the validation job, without their messages.
WITH further (delivery_id, check_nr, status, country, indicator) AS (
    SELECT delivery_id, 2, if(finding = 'missing', 'FOUT', 'WAARSCHUWING'), NULL::VARCHAR, NULL::VARCHAR
    FROM member_check WHERE finding = 'missing' OR dimension = 'country' GROUP BY delivery_id, dimension, finding
    UNION ALL
    SELECT delivery_id, 2, status, NULL, indicator_code FROM indicator_coverage WHERE status != 'OK'
    UNION ALL
    SELECT delivery_id, 3, 'FOUT', country_code, indicator_code FROM judged_rows WHERE value_out_of_range
    UNION ALL
    SELECT DISTINCT delivery_id, 3, 'FOUT', NULL, NULL FROM judged_rows WHERE benchmark_out_of_range
    UNION ALL
    SELECT delivery_id, 4, 'FOUT', country_code, indicator_code FROM duplicate_keys
    UNION ALL
    SELECT delivery_id, 5, 'WAARSCHUWING', country_code, indicator_code || ' vs ' || other_code
    FROM consistency_check WHERE outcome = 'violated'
    UNION ALL
    SELECT delivery_id, 6, 'WAARSCHUWING', country_code, indicator_code FROM judged_rows WHERE outlier
)
SELECT * FROM further WHERE delivery_id IN (SELECT delivery_id FROM structure_check WHERE status != 'FOUT')
UNION ALL
SELECT delivery_id, 1, status, NULL, NULL FROM structure_check WHERE status != 'OK'
