-- uses: clean_texts, numbered_patterns
WITH hits AS (
    SELECT page_id, indicator_code, pattern_no, try_cast(regexp_extract(text, pattern, 1, 'i') AS INTEGER) AS number
    FROM clean_texts, numbered_patterns
    WHERE column_no = 0 AND number IS NOT NULL
), judged AS (
    SELECT *, row_number() OVER best_first = 1 AS won, number != first_value(number) OVER best_first AS disagrees
    FROM hits WINDOW best_first AS (PARTITION BY page_id, indicator_code ORDER BY pattern_no)
)
SELECT indicator_code, pattern_no, count(page_id) AS n_matched, count(*) FILTER (won) AS n_won,
       count(*) FILTER (disagrees) AS n_disagree
FROM numbered_patterns LEFT JOIN judged USING (indicator_code, pattern_no)
GROUP BY ALL
