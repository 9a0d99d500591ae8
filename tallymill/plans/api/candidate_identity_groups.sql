-- uses: current_records
WITH RECURSIVE candidates AS (
    SELECT account_id, id, nullif(lower(trim(strings['email'], ' ')), '') AS email,
           nullif(regexp_replace(strings['phone'], '[^0-9]', '', 'g'), '') AS phone
    FROM current_records WHERE endpoint = '/candidates'
), links AS (
    SELECT account_id, a.id AS one, b.id AS other FROM candidates a JOIN candidates b USING (account_id, email)
    UNION
    SELECT account_id, a.id, b.id FROM candidates a JOIN candidates b USING (account_id, phone)
), reachable AS (
    SELECT account_id, id AS candidate_id, id AS one FROM candidates
    UNION
    SELECT account_id, candidate_id, other FROM reachable JOIN links USING (account_id, one)
)
SELECT account_id, candidate_id, min(one) AS person_id, count(*) AS n_records FROM reachable GROUP BY ALL
