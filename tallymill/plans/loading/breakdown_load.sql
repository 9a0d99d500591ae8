WITH split AS (
    SELECT delivery_id, line_no, kind, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS raw,
           array_to_string(raw, ',') = line_text AND len(raw) = if(kind = 'generation', 5, 4) AS well_formed
    FROM breakdown_lines JOIN deliveries USING (delivery_id)
    WHERE kind IN ('generation', 'sector') AND line_no > 1 AND line_text != ''
), unquoted AS (
    SELECT *, [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN if(well_formed, raw, [])] AS cells
    FROM split
), checked AS (
    SELECT delivery_id, line_no, kind, cells[1] AS segment, if(kind = 'generation', cells[2], NULL) AS age_range,
           cells[-3] AS indicator_code, cells[-2] AS indicator_label, trim(cells[-1], ' ') AS number,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN segment IS NULL OR indicator_code IS NULL THEN 'missing_key'
                WHEN kind = 'generation' AND segment NOT IN ('Gen Z', 'Millennials', 'Gen X', 'Baby Boomers')
                    THEN 'unknown_generation'
                WHEN NOT regexp_full_match(number, '[0-9]+(\.[0-9]+)?') OR try_cast(number AS DOUBLE) > 100
                    THEN 'bad_value' END AS fault
    FROM unquoted
), judged AS (
    SELECT *, coalesce(fault, if(row_number() OVER same_key = 1, 'accepted', 'repeated')) AS outcome
    FROM checked WINDOW same_key AS (PARTITION BY delivery_id, segment, indicator_code, fault ORDER BY line_no)
)
SELECT * EXCLUDE (number, fault, outcome),
       if(outcome = 'accepted', try_cast(number AS DECIMAL(5, 2)), NULL) AS value_pct, outcome
FROM judged
