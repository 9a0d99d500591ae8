SELECT * FROM (
    SELECT 'market_rows' AS input_table, delivery_id, line_no, indicator_code, respondent_type || '_' AS expected_prefix
    FROM market_rows
    UNION ALL
    SELECT 'global_rows', delivery_id, line_no, indicator_code, 'global_' FROM global_rows
)
WHERE starts_with(indicator_code, expected_prefix) IS NOT TRUE
