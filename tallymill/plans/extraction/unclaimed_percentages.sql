-- uses: clean_texts, numbered_patterns
WITH sentences AS (
    SELECT page_id, unnest(string_split(replace(text, '. ', '.' || chr(10)), chr(10))) AS sentence
    FROM clean_texts WHERE column_no > 0
)
SELECT regexp_replace(lower(sentence), '[0-9]+', '#', 'g') AS wording, count(*) AS n_sentences,
       count(DISTINCT page_id) AS n_pages, min(page_id) AS example_page_id
FROM sentences
WHERE regexp_matches(sentence, '[0-9]%')
  AND NOT EXISTS (FROM numbered_patterns WHERE regexp_matches(sentence, pattern, 'i'))
GROUP BY ALL
