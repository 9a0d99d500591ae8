WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 3, 1)), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = reached_id
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached_id) AS component_id, min(reached_id) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
