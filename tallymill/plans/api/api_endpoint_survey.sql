WITH classed AS (
    SELECT DISTINCT *,
           CASE status_code WHEN 200 THEN 'ok' WHEN 401 THEN 'unauthorized' WHEN 403 THEN 'forbidden'
                WHEN 404 THEN 'not_found' ELSE if(status_code IS NULL, 'error', 'other') END AS status_class
    FROM api_responses
)
SELECT endpoint, status_class, count(*) AS n_responses,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY endpoint) AS pct, count(DISTINCT account_id) AS n_accounts,
       last(response_id ORDER BY requested_at, response_id) AS last_response_id,
       last(CASE status_class WHEN 'ok' THEN left(body, 200) WHEN 'other' THEN left(body, 100) END
            ORDER BY requested_at, response_id) AS preview
FROM classed GROUP BY endpoint, status_class
