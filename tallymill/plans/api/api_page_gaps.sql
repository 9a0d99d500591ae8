-- uses: landed_pages
-- Lists every missing page; consecutive ones share their distance from their rank.
WITH asked AS (
    FROM landed_pages
    WHERE page_no > 0
      AND endpoint IN ('/candidates', '/vacancies', '/clients', '/placements', '/pipeline', '/candidate-notes')
), expected AS (
    SELECT account_id, crawl_id, endpoint, unnest(generate_series(1, n_pages)) AS page_no
    FROM (
        SELECT account_id, crawl_id, endpoint,
               greatest(max(page_no), max(ceil(total / page_limit)) FILTER (usable AND page_limit > 0))::BIGINT
                   AS n_pages
        FROM asked GROUP BY ALL
    )
), missing AS (
    SELECT *, page_no - row_number() OVER (PARTITION BY account_id, crawl_id, endpoint ORDER BY page_no) AS run_no
    FROM expected ANTI JOIN (FROM asked WHERE usable) USING (account_id, crawl_id, endpoint, page_no)
)
SELECT account_id, crawl_id, endpoint, min(page_no) AS first_page, max(page_no) AS last_page
FROM missing GROUP BY account_id, crawl_id, endpoint, run_no
