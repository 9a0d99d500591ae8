-- uses: clean_texts
SELECT page_id, column_no, coalesce(n_words, 0) AS n_words, coalesce(text, '') AS column_text
FROM (SELECT page_id, unnest([1, 2, 3]) AS column_no FROM report_pages)
LEFT JOIN clean_texts USING (page_id, column_no)
