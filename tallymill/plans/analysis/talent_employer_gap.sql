-- uses: stored_cells
SELECT country_code, t.indicator_code[8:] AS topic, count(*) AS n_pairs, avg(t.value_pct) AS talent_pct,
       avg(e.value_pct) AS employer_pct, avg(e.value_pct - t.value_pct) AS gap_pp,
       count(*) FILTER (e.value_pct > t.value_pct) AS n_employer_higher
FROM stored_cells t JOIN stored_cells e USING (source_id, country_code)
WHERE starts_with(t.indicator_code, 'talent_') AND e.indicator_code = 'employer_' || t.indicator_code[8:]
GROUP BY ALL
