-- uses: current_records
SELECT account_id, id AS candidate_id, strings['status'] AS status, strings['source'] AS source, open_to_work,
       response_id, first_seen_at, requested_at AS last_seen_at
FROM current_records WHERE endpoint = '/candidates'
