WITH editions AS (
    SELECT source_name, survey_year, arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id
    FROM deliveries WHERE kind = 'global' AND source_name IS NOT NULL AND survey_year IS NOT NULL GROUP BY ALL
), figures AS (
    SELECT r.delivery_id, r.line_no, r.indicator_code, r.year_prev_pct, earlier.delivery_id AS previous_delivery_id,
           arg_min(p.value_pct, p.line_no) AS published_pct
    FROM global_rows r
    JOIN editions e USING (delivery_id)
    LEFT JOIN editions earlier ON earlier.source_name = e.source_name AND earlier.survey_year = e.survey_year - 1
    LEFT JOIN global_rows p ON p.delivery_id = earlier.delivery_id AND p.indicator_code = r.indicator_code
    WHERE r.indicator_code IS NOT NULL AND r.year_prev_pct IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN published_pct IS NULL THEN 'unverified' WHEN published_pct = year_prev_pct THEN 'agrees'
               ELSE 'differs' END AS finding
FROM figures
