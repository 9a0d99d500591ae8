-- uses: placed_words
-- The normalised text of each print column with words, and of each whole page as column 0.
WITH raw AS (
    SELECT page_id, column_no, count(*) AS n_words,
           string_agg(word, ' ' ORDER BY round_even(top / 5, 0), x0, seq) AS text
    FROM placed_words GROUP BY ALL
    UNION ALL
    SELECT page_id, 0, NULL, coalesce(page_text, '') FROM report_pages
)
SELECT page_id, column_no, n_words,
       trim(regexp_replace(
           regexp_replace(translate(text, '‘’–—', '''''--'), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'),
           'pay/ benefits', 'pay/benefits', 'gi'), ' ') AS text
FROM raw
