-- uses: current_records
WITH skills AS (
    SELECT DISTINCT account_id, endpoint, id, open_to_work, lower(trim(element ->> '$', ' ')) AS skill
    FROM (SELECT *, unnest(json_extract(item, '$.skills[*]')) AS element FROM current_records)
    WHERE json_type(element) = 'VARCHAR'
      AND (endpoint = '/candidates' OR (endpoint = '/vacancies' AND strings['status'] = 'open'))
)
SELECT skill, count(*) FILTER (endpoint = '/candidates') AS n_candidates,
       count(*) FILTER (endpoint = '/candidates' AND open_to_work) AS n_available,
       count(*) FILTER (endpoint = '/vacancies') AS n_open_vacancies,
       n_available / nullif(n_open_vacancies, 0) AS available_per_vacancy
FROM skills WHERE skill != '' GROUP BY skill
