-- uses: current_records
WITH linked AS (
    SELECT account_id, integers['vacancyId'] AS vacancy_id, endpoint = '/pipeline' AS applied,
           integers['candidateId'] AS candidate_id, if(applied, strings['stage'], NULL) AS stage, has_reason
    FROM current_records WHERE endpoint IN ('/pipeline', '/placements')
), vacancies AS (
    SELECT account_id, id AS vacancy_id, integers['clientId'] AS client_id
    FROM current_records WHERE endpoint = '/vacancies'
)
SELECT account_id, vacancy_id, client_id, count(*) FILTER (applied) AS n_applications,
       count(DISTINCT candidate_id) FILTER (applied) AS n_candidates, count(*) FILTER (stage = 'hired') AS n_hired,
       count(*) FILTER (stage = 'rejected') AS n_rejected,
       count(*) FILTER (stage = 'rejected' AND has_reason) AS n_with_reason,
       count(*) FILTER (NOT applied) AS n_placements, 100 * n_hired / nullif(n_hired + n_rejected, 0) AS hire_pct
FROM vacancies LEFT JOIN linked USING (account_id, vacancy_id)
GROUP BY account_id, vacancy_id, client_id
