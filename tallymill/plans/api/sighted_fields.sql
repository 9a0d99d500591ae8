-- uses: sightings
-- Every member of every sighting, with its type and its value as text.
SELECT * EXCLUDE (value), value ->> '$' AS text,
       CASE json_type(value) WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
            WHEN 'VARCHAR' THEN 'string' ELSE coalesce(lower(json_type(value)), 'null') END AS json_type
FROM (
    SELECT response_id, item_no, endpoint, requested_at,
           unnest(json_keys(item)) AS field_name, unnest(json_extract(item, '$.*')) AS value
    FROM sightings
)
