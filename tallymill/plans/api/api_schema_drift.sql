-- uses: sightings, sighted_fields
WITH counts AS (
    SELECT s.endpoint, field_name, date_trunc('month', make_timestamp(epoch_us(s.requested_at)))::DATE AS month_start,
           count(*) AS n_records, count(*) FILTER (json_type != 'null') AS n_filled
    FROM sightings s
    JOIN (SELECT DISTINCT endpoint, field_name FROM sighted_fields) USING (endpoint)
    LEFT JOIN sighted_fields USING (response_id, item_no, field_name)
    GROUP BY ALL
)
SELECT *, 100 * n_filled / n_records AS filled_pct,
       lag(filled_pct) OVER (PARTITION BY endpoint, field_name ORDER BY month_start) AS previous_pct,
       CASE WHEN previous_pct = 0 AND filled_pct != 0 THEN 'appeared'
            WHEN previous_pct != 0 AND filled_pct = 0 THEN 'vanished' END AS drift
FROM counts
