-- uses: clean_texts, numbered_patterns
-- A lazy prefix finds the leftmost match; closing a group before the number captures all that precedes it.
WITH winners AS (
    SELECT page_id, indicator_code, text, pattern
    FROM clean_texts JOIN numbered_patterns ON column_no = page_column
    WHERE column_no > 0 AND page_id IN (SELECT page_id FROM report_pages) AND regexp_matches(text, pattern, 'i')
    QUALIFY row_number() OVER (PARTITION BY page_id, indicator_code ORDER BY pattern_no) = 1
)
SELECT page_id, indicator_code, regexp_extract(text, pattern, 1, 'i')::DOUBLE AS value_pct,
       len(regexp_extract_all(regexp_extract(text, pattern, 0, 'i'), '%'))::INTEGER AS n_percent_signs,
       regexp_matches(
           regexp_extract(text, '^(.*?' || replace(pattern, '([0-9]{1,3})', ')[0-9]{1,3}'), 1, 'i'),
           '[0-9]\.?$') AS cut_number
FROM winners
WHERE cut_number OR n_percent_signs > 1
