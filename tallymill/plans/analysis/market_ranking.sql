-- uses: stored_cells
SELECT source_id, indicator_code, country_code, value_pct,
       (rank() OVER (PARTITION BY source_id, indicator_code ORDER BY value_pct DESC))::INTEGER AS market_rank,
       count(*) OVER (PARTITION BY source_id, indicator_code) AS n_markets, deviation_pp
FROM stored_cells
