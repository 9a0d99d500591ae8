-- uses: current_records
WITH links (endpoint, field_name, target) AS (
    VALUES ('/pipeline', 'candidateId', '/candidates'), ('/placements', 'candidateId', '/candidates'),
           ('/candidate-notes', 'candidateId', '/candidates'), ('/pipeline', 'vacancyId', '/vacancies'),
           ('/placements', 'vacancyId', '/vacancies'), ('/vacancies', 'clientId', '/clients')
), used AS (
    SELECT account_id, endpoint, field_name, target, integers[field_name] AS target_id
    FROM current_records JOIN links USING (endpoint)
)
SELECT u.account_id, u.endpoint, field_name, count(*) AS n_records, count(*) - count(target_id) AS n_unset,
       count(target_id) FILTER (t.id IS NULL) AS n_dangling,
       count(DISTINCT target_id) FILTER (t.id IS NULL) AS n_missing_targets
FROM used u LEFT JOIN current_records t ON t.account_id = u.account_id AND t.endpoint = target AND t.id = target_id
GROUP BY ALL
