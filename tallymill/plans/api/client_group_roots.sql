-- uses: current_records
-- Walks down from the roots; a client that is never reached hangs on a cycle.
WITH RECURSIVE clients AS (
    SELECT account_id, id AS client_id, integers['parentId'] AS parent_id
    FROM current_records WHERE endpoint = '/clients'
), reached AS (
    SELECT account_id, client_id, client_id AS root_id, 0 AS depth,
           if(parent_id IS NULL, 'rooted', 'dangling') AS outcome
    FROM clients c
    WHERE NOT EXISTS (FROM clients p WHERE p.account_id = c.account_id AND p.client_id = c.parent_id)
    UNION ALL
    SELECT c.account_id, c.client_id, root_id, depth + 1, outcome
    FROM clients c JOIN reached p ON p.account_id = c.account_id AND p.client_id = c.parent_id
)
SELECT account_id, client_id, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY account_id, root_id), 0) AS group_size,
       coalesce(outcome, 'cycle') AS outcome
FROM clients LEFT JOIN reached USING (account_id, client_id)
