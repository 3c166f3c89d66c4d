-- Running championship total per (season, driver) through the rounds.
SELECT season, round, driver_id, points,
       SUM(COALESCE(CAST(points AS DOUBLE), 0)) OVER (PARTITION BY season, driver_id ORDER BY round
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM gold_fact_race_results
