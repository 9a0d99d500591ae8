-- Each response once, with its parsed body if it was answered with valid JSON.
SELECT * EXCLUDE (body), (json_type(document, '$.items') = 'ARRAY') IS TRUE AS usable,
       if(json_type(document, '$.total') LIKE '%BIGINT', try_cast(document ->> 'total' AS BIGINT), NULL) AS total
FROM (SELECT DISTINCT *, if(status_code = 200, try_cast(body AS JSON), NULL) AS document FROM api_responses)
