-- Each word once, with the print column it stands in.
SELECT DISTINCT *, CASE WHEN x0 < 480 THEN 1 WHEN x0 < 960 THEN 2 ELSE 3 END AS column_no
FROM page_words
