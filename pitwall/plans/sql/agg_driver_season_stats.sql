-- Per (season, driver) statistics over the race-entry fact.
SELECT season, driver_id,
       CAST(COUNT(*) AS BIGINT) AS races_entered,
       CAST(COUNT(*) FILTER (WHERE finish_position = 1) AS BIGINT) AS wins,
       CAST(COUNT(*) FILTER (WHERE finish_position <= 3) AS BIGINT) AS podiums,
       CAST(COUNT(*) FILTER (WHERE finish_position <= 10 AND is_classified) AS BIGINT) AS points_finishes,
       SUM(CAST(points AS DOUBLE)) AS total_points,
       AVG(finish_position) AS avg_finish_position,
       AVG(grid_position) AS avg_grid_position,
       MIN(finish_position) AS best_finish,
       CAST(COUNT(*) FILTER (WHERE status = 'Finished') AS BIGINT) AS races_finished,
       CAST(COUNT(*) FILTER (WHERE status <> 'Finished' AND is_classified = FALSE) AS BIGINT) AS dnfs
FROM gold_fact_race_results
GROUP BY season, driver_id
