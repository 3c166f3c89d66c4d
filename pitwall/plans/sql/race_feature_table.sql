-- Pre-race features and labels for every race-entry fact row.
WITH base AS (
    SELECT f.race_id, r.race_date, f.driver_id, f.constructor_id, r.circuit_id, f.finish_position, f.season,
           f.round, f.grid_position, f.qualifying_position, f.points
    FROM gold_fact_race_results f LEFT JOIN gold_dim_races r ON f.race_id = r.race_id
), w AS (
    SELECT *,
           COALESCE(SUM(COALESCE(CAST(points AS DOUBLE), 0)) OVER (PARTITION BY season, driver_id ORDER BY round
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS so_far,
           AVG(finish_position) OVER (PARTITION BY season, driver_id ORDER BY round
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS last3
    FROM base
), m AS (SELECT median(last3) AS med FROM w)
SELECT w.race_id, w.race_date, w.driver_id, w.constructor_id, w.circuit_id, w.finish_position, w.season,
       w.grid_position, w.qualifying_position, w.grid_position - w.qualifying_position AS grid_penalty_positions,
       COALESCE(d.total_points, 0) AS driver_prior_season_points,
       CAST(COALESCE(d.wins, 0) AS BIGINT) AS driver_prior_season_wins,
       COALESCE(c.total_points, 0) AS constructor_prior_season_points,
       COALESCE(c.dnf_rate_pct, 0) AS constructor_prior_season_dnf_rate,
       cs.avg_lap_time_ms AS circuit_avg_lap_time_ms, cs.total_races AS circuit_races_held,
       CAST(CASE WHEN d.total_points IS NULL OR d.wins IS NULL OR c.total_points IS NULL OR c.dnf_rate_pct IS NULL
                 THEN 1 ELSE 0 END AS INTEGER) AS is_rookie_or_new_team,
       w.so_far AS driver_points_this_season_so_far,
       COALESCE(w.last3, (SELECT med FROM m)) AS driver_avg_finish_last_3,
       CAST(CASE WHEN w.finish_position <= 10 THEN 1 ELSE 0 END AS INTEGER) AS top10_finish,
       CAST(CASE WHEN w.finish_position <= 3 THEN 1 ELSE 0 END AS INTEGER) AS podium_finish
FROM w
LEFT JOIN agg_driver_season_stats d ON d.season + 1 = w.season AND d.driver_id = w.driver_id
LEFT JOIN agg_constructor_season_stats c ON c.season + 1 = w.season AND c.constructor_id = w.constructor_id
LEFT JOIN agg_circuit_stats cs ON cs.circuit_id = w.circuit_id
