WITH parsed AS (
    SELECT *, regexp_extract(coalesce(notes, ''), '^p\.([0-9]{1,4}(/[0-9]{1,4})*):', 1) AS cited,
           regexp_extract_all(coalesce(notes, ''), '([0-9]+(\.[0-9]+)?)%', 1)::DOUBLE[] AS figures
    FROM global_rows
)
SELECT delivery_id, line_no, if(cited = '', [], string_split(cited, '/'))::INTEGER[] AS pages,
       len(figures)::INTEGER AS n_figures,
       CASE WHEN value_pct IS NULL THEN 'no_value' WHEN n_figures = 0 THEN 'no_figure'
            WHEN list_contains(figures, value_pct) THEN 'confirmed' ELSE 'contradicted' END AS finding
FROM parsed
