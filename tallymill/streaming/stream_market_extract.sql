-- uses: market_extract
SELECT country_code, indicator_code, count(*) AS n_pages, count(value_pct) AS n_filled,
       last(page_id ORDER BY landed_at, page_id) FILTER (value_pct IS NOT NULL) AS latest_page_id,
       last(value_pct ORDER BY landed_at, page_id) FILTER (value_pct IS NOT NULL) AS latest_pct
FROM market_extract JOIN report_pages USING (page_id)
GROUP BY ALL
