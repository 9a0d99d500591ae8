WITH names AS (
    SELECT delivery_id, country_name FROM deliveries, markets WHERE kind = 'report'
    UNION
    SELECT delivery_id, country_name FROM deliveries JOIN report_pages USING (delivery_id)
    WHERE kind = 'report' AND country_name IS NOT NULL
)
SELECT delivery_id, country_name, country_code, count(page_id) AS n_pages, min(page_number) AS first_page,
       CASE WHEN country_code IS NULL THEN 'unknown' WHEN n_pages = 0 THEN 'no_page'
            WHEN n_pages = 1 THEN 'ok' ELSE 'repeated' END AS finding
FROM names LEFT JOIN markets USING (country_name) LEFT JOIN report_pages USING (delivery_id, country_name)
GROUP BY delivery_id, country_name, country_code
