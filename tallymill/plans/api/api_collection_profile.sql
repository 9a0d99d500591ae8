-- uses: current_records
WITH candidates AS (FROM current_records WHERE endpoint = '/candidates'),
applications AS (FROM current_records WHERE endpoint = '/pipeline'),
entries (account_id, endpoint, measure, label, counts) AS (
    SELECT account_id, endpoint, 'total', endpoint, true FROM current_records
    UNION ALL SELECT account_id, endpoint, 'status', strings['status'], true FROM candidates
    UNION ALL SELECT account_id, endpoint, 'source', strings['source'], true FROM candidates
    UNION ALL SELECT account_id, endpoint, 'stage', strings['stage'], true FROM applications
    UNION ALL SELECT account_id, endpoint, 'filled', 'rejectionReason', has_reason FROM applications
    UNION ALL SELECT account_id, endpoint, 'filled', 'openToWork', open_to_work FROM candidates
    UNION ALL
    SELECT account_id, endpoint, 'filled', 'skills', json_array_length(item, '$.skills') > 0 OR strings['skills'] != ''
    FROM candidates
    UNION ALL
    SELECT account_id, endpoint, 'filled', field, json_type(item, '$.' || field) != 'NULL'
    FROM candidates, unnest(['location', 'company', 'scrapedOn', 'branche', 'industry']) AS fields(field)
)
SELECT account_id, measure, label, count(*) FILTER (counts) AS n, 100 * count(*) FILTER (counts) / max(n_records) AS pct
FROM entries
JOIN (SELECT account_id, endpoint, count(*) AS n_records FROM current_records GROUP BY ALL) USING (account_id, endpoint)
GROUP BY ALL
