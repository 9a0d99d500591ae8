WITH counted AS (
    SELECT *, count(global_avg_pct) OVER (PARTITION BY delivery_id, indicator_code, global_avg_pct) AS n_alike
    FROM market_rows WHERE indicator_code IS NOT NULL
), compared AS (
    SELECT *, first_value(global_avg_pct) OVER (
        PARTITION BY delivery_id, indicator_code ORDER BY n_alike DESC, global_avg_pct) AS usual_pct
    FROM counted
)
SELECT delivery_id, indicator_code, count(DISTINCT global_avg_pct) AS n_benchmarks,
       count(*) FILTER (global_avg_pct IS NULL) AS n_null, usual_pct,
       count(*) FILTER (global_avg_pct != usual_pct) AS n_deviating
FROM compared GROUP BY ALL HAVING count(DISTINCT [global_avg_pct]) > 1
