SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, endpoint, count(*) AS n_responses,
       count(*) FILTER (status_code = 200) AS n_ok, count(*) FILTER (status_code IN (401, 403)) AS n_denied,
       count(*) FILTER (status_code = 404) AS n_not_found,
       count(*) FILTER (coalesce(status_code, 0) NOT IN (200, 401, 403, 404)) AS n_other,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(requested_at) > 3600000000) AS n_late
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY ALL
