-- uses: current_records
WITH candidates AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY id) <= 500 AS sampled,
           count(*) OVER (PARTITION BY account_id) AS n_candidates
    FROM current_records WHERE endpoint = '/candidates'
)
SELECT account_id, field_name, strings[field_name] AS label, count(*) FILTER (sampled) AS n_sample, count(*) AS n_all,
       100 * count(*) FILTER (sampled) / least(max(n_candidates), 500) AS sample_pct,
       100 * count(*) / max(n_candidates) AS all_pct
FROM candidates, unnest(['status', 'source']) AS fields(field_name)
GROUP BY ALL
