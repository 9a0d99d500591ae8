SELECT 'markets' AS table_name, count(*) AS n_rows FROM markets
UNION ALL SELECT 'indicator_rules', count(*) FROM indicator_rules
UNION ALL SELECT 'data_dictionary', count(*) FROM data_dictionary
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
UNION ALL SELECT 'report_pages', count(*) FROM report_pages
UNION ALL SELECT 'page_words', count(*) FROM page_words
UNION ALL SELECT 'market_rows', count(*) FROM market_rows
UNION ALL SELECT 'global_rows', count(*) FROM global_rows
UNION ALL SELECT 'breakdown_lines', count(*) FROM breakdown_lines
UNION ALL SELECT 'stored_sources', count(*) FROM stored_sources
UNION ALL SELECT 'stored_indicators', count(*) FROM stored_indicators
UNION ALL SELECT 'api_responses', count(*) FROM api_responses
