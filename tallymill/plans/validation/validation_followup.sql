-- uses: validation_issues, member_check, structure_check
WITH RECURSIVE files AS (
    SELECT delivery_id, source_code,
           lag(delivery_id) OVER (PARTITION BY source_code ORDER BY delivered_at, delivery_id) AS before_id
    FROM deliveries WHERE kind = 'market'
), findings AS (
    SELECT delivery_id, before_id, struct_pack(check_nr, status, country, indicator, code) AS finding
    FROM (
        SELECT *, NULL::VARCHAR AS code FROM validation_issues WHERE check_nr != 2 OR indicator IS NOT NULL
        UNION
        SELECT delivery_id, 2, if(finding = 'missing', 'FOUT', 'WAARSCHUWING'), NULL, NULL, code
        FROM member_check SEMI JOIN (FROM structure_check WHERE status != 'FOUT') USING (delivery_id)
        WHERE finding = 'missing' OR dimension = 'country'
    ) JOIN files USING (delivery_id)
), runs AS (
    SELECT delivery_id, finding, 'new' AS state, delivery_id AS since_delivery_id, 1::BIGINT AS n_deliveries
    FROM findings own ANTI JOIN findings old ON old.delivery_id = own.before_id AND old.finding = own.finding
    UNION ALL
    SELECT files.delivery_id, runs.finding, if(again.delivery_id IS NULL, 'gone', 'open'), since_delivery_id,
           n_deliveries + (again.delivery_id IS NOT NULL)::INT
    FROM runs
    JOIN files ON files.before_id = runs.delivery_id
    LEFT JOIN findings again ON again.delivery_id = files.delivery_id AND again.finding = runs.finding
    WHERE state != 'gone'
)
SELECT delivery_id, source_code, finding.*, state, since_delivery_id, n_deliveries FROM runs JOIN files USING (delivery_id)
