-- uses: extraction_provenance
WITH grid AS (
    SELECT *, coalesce(list_contains(absent_in, country_code), false)
              OR coalesce(NOT list_contains(only_in, country_code), false) AS not_asked
    FROM report_pages JOIN markets USING (country_name), indicator_rules
)
SELECT page_id, delivery_id, country_name, country_code, indicator_code, indicator_label, respondent_type,
       if(not_asked, NULL, found.value_pct) AS value_pct, global_avg_pct, page_number,
       CASE WHEN not_asked THEN override_note WHEN found.value_pct IS NULL THEN 'not in RM' ELSE '' END
           AS extraction_note
FROM grid LEFT JOIN extraction_provenance AS found USING (page_id, indicator_code)
