WITH failures AS (
    SELECT *, (epoch_us(requested_at) - epoch_us(lag(requested_at) OVER in_order) <= 300000000) IS NOT TRUE AS starts
    FROM (SELECT DISTINCT * FROM api_responses WHERE status_code IS NULL OR status_code = 429 OR status_code >= 500)
    WINDOW in_order AS (PARTITION BY account_id ORDER BY requested_at)
)
SELECT account_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_failures,
       count(DISTINCT endpoint) AS n_endpoints
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY account_id ORDER BY requested_at) AS outage_no FROM failures)
GROUP BY account_id, outage_no
