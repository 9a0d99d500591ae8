-- uses: landed_pages
WITH members AS (
    SELECT *, coalesce(json_keys(document), []) AS top_keys, json_extract(document, '$.*') AS top_values
    FROM landed_pages WHERE status_code = 200
), located AS (
    SELECT *, list_position([json_array_length(v) > 0 FOR v IN top_values], true) AS position FROM members
), lists AS (
    SELECT *, if(json_type(document) = 'ARRAY', document, top_values[position]) AS elements FROM located
)
SELECT response_id, endpoint,
       CASE WHEN document IS NULL THEN 'invalid'
            WHEN json_type(document) IN ('ARRAY', 'OBJECT') THEN lower(json_type(document)) ELSE 'scalar' END AS shape,
       top_keys, top_keys[position] AS list_key, coalesce(json_array_length(elements), 0)::INTEGER AS n_items,
       coalesce(json_keys(elements, '$[0]'), []) AS first_item_fields
FROM lists
