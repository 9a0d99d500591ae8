-- uses: landed_pages
-- Every object of every items array.
SELECT *, if(json_type(item, '$.id') LIKE '%BIGINT', try_cast(item ->> 'id' AS BIGINT), NULL) AS id
FROM (
    SELECT * EXCLUDE (document, items), unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS item_no
    FROM (SELECT *, json_extract(document, '$.items[*]') AS items FROM landed_pages WHERE usable)
)
WHERE json_type(item) = 'OBJECT'
