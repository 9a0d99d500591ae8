-- uses: sightings, sighted_fields
-- The last version of each record, with its string and its integer members as maps.
WITH typed AS (
    SELECT response_id, item_no,
           map_from_entries(list((field_name, text)) FILTER (json_type = 'string')) AS strings,
           map_from_entries(list((field_name, try_cast(text AS BIGINT))) FILTER (json_type = 'integer')) AS integers
    FROM sighted_fields GROUP BY ALL
)
SELECT *, min(requested_at) OVER (PARTITION BY account_id, endpoint, id) AS first_seen_at,
       ((item -> 'openToWork')::VARCHAR = 'true') IS TRUE AS open_to_work,
       (strings['rejectionReason'] != '' OR strings['rejection_reason'] != '') IS TRUE AS has_reason
FROM sightings JOIN typed USING (response_id, item_no)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, endpoint, id ORDER BY requested_at DESC, response_id DESC, item_no DESC) = 1
