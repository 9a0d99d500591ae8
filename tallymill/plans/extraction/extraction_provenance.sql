-- uses: clean_texts, numbered_patterns
SELECT page_id, indicator_code, if(column_no = 0, 'page', 'column') AS found_in, pattern_no,
       regexp_extract(text, pattern, 0, 'i') AS matched_text,
       try_cast(regexp_extract(text, pattern, 1, 'i') AS DOUBLE) AS value_pct
FROM clean_texts JOIN numbered_patterns ON column_no IN (0, page_column)
WHERE page_id IN (SELECT page_id FROM report_pages JOIN markets USING (country_name))
  AND regexp_matches(text, pattern, 'i')
QUALIFY row_number() OVER (PARTITION BY page_id, indicator_code ORDER BY column_no DESC, pattern_no) = 1
