SELECT indicator_code, page_column, unnest(patterns) AS pattern,
       generate_subscripts(patterns, 1)::INTEGER AS pattern_no
FROM indicator_rules
