-- uses: sightings
WITH entered AS (
    SELECT account_id, id, requested_at, response_id, item_no, item ->> 'stage' AS stage
    FROM sightings
    WHERE endpoint = '/pipeline' AND id IS NOT NULL AND json_type(item, '$.stage') = 'VARCHAR'
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (
        PARTITION BY account_id, id ORDER BY requested_at, response_id, item_no)
)
SELECT account_id, id AS application_id, (row_number() OVER in_order - 1)::INTEGER AS change_no,
       lag(stage) OVER in_order AS from_stage, stage AS to_stage, requested_at AS changed_at,
       (epoch_us(requested_at) - epoch_us(lag(requested_at) OVER in_order)) // 1000000 AS seconds_in_stage
FROM entered
WINDOW in_order AS (PARTITION BY account_id, id ORDER BY requested_at, response_id, item_no)
QUALIFY change_no > 0
