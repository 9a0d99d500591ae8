-- uses: clean_texts
SELECT page_id, text AS clean_text, length(text)::INTEGER AS n_chars FROM clean_texts WHERE column_no = 0
