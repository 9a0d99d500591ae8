-- uses: landed_pages, sightings
SELECT p.account_id, p.crawl_id, p.endpoint, count(DISTINCT response_id) AS n_responses,
       count(DISTINCT response_id) FILTER (NOT p.usable) AS n_unusable,
       arg_max(p.total, (p.requested_at, response_id)) FILTER (p.usable) AS total,
       count(item_no) AS n_items, count(DISTINCT id) AS n_ids,
       arg_max(p.total, (p.requested_at, response_id)) FILTER (p.usable) - count(DISTINCT id) AS n_missing
FROM landed_pages p LEFT JOIN sightings USING (response_id)
WHERE p.endpoint IN ('/candidates', '/vacancies', '/clients', '/placements', '/pipeline', '/candidate-notes')
GROUP BY ALL
