-- uses: placed_words
WITH candidates AS (
    SELECT source_code, usual, unnest(range(usual - 120, usual + 121))::INTEGER AS border
    FROM (SELECT DISTINCT source_code FROM placed_words), (VALUES (480), (960)) AS borders(usual)
), strips AS (
    SELECT c.source_code, usual, border, count(x0) AS n
    FROM candidates c
    LEFT JOIN placed_words w ON w.source_code = c.source_code AND x0 >= border - 30 AND x0 < border
    GROUP BY ALL
), best AS (
    SELECT source_code,
           first(border ORDER BY n, abs(border - usual), border) FILTER (usual = 480) AS border_1,
           first(border ORDER BY n, abs(border - usual), border) FILTER (usual = 960) AS border_2
    FROM strips GROUP BY ALL
)
SELECT source_code, border_1, border_2, count(*) AS n_words,
       count(*) FILTER (column_no != 1 + (x0 >= border_1)::INTEGER + (x0 >= border_2)::INTEGER) AS n_moved
FROM best JOIN placed_words USING (source_code)
GROUP BY ALL
