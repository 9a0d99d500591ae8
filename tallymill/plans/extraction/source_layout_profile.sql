-- uses: placed_words
SELECT source_code, column_no, count(*) AS n_words, count(DISTINCT page_id) AS n_pages, median(x0) AS median_x0,
       first(x0 ORDER BY n_here DESC, x0) AS left_margin,
       count(*) FILTER ((x0 >= 450 AND x0 < 480) OR (x0 >= 930 AND x0 < 960)) AS n_near_border
FROM (SELECT *, count(*) OVER (PARTITION BY source_code, x0) AS n_here FROM placed_words)
GROUP BY ALL
