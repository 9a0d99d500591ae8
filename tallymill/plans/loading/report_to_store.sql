-- uses: market_extract
WITH counts AS (
    SELECT delivery_id, source_code, delivered_at, count(page_id) AS n_rows, count(value_pct) AS n_filled,
           count(*) FILTER (value_pct NOT BETWEEN 0 AND 100) AS n_out_of_range,
           count(*) FILTER (n_copies > 1) AS n_repeated,
           count(*) FILTER (abs(value_pct - global_avg_pct) > 25) AS n_outliers
    FROM deliveries
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY delivery_id, country_code, indicator_code) AS n_copies FROM market_extract
    ) USING (delivery_id)
    WHERE kind = 'report' GROUP BY ALL
), outcomes AS (
    SELECT *, n_rows > 0 AND n_out_of_range + n_repeated = 0 AS passed,
           CASE WHEN NOT passed THEN 'refused'
                WHEN row_number() OVER (
                    PARTITION BY source_code, passed ORDER BY delivered_at DESC, delivery_id DESC) = 1
                THEN 'loaded' ELSE 'superseded' END AS outcome
    FROM counts
)
SELECT * EXCLUDE (delivered_at, passed, n_exported),
       coalesce(max(n_rows) FILTER (outcome = 'loaded') OVER (PARTITION BY source_code), n_exported, 0) AS n_stored
FROM outcomes
LEFT JOIN (SELECT source_code, count(*) AS n_exported FROM stored_indicators GROUP BY ALL) USING (source_code)
