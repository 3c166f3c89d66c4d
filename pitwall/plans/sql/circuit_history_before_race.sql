-- Earlier races at each race's circuit, and the mean of all their laps.
SELECT r.race_id, r.season, r."round", r.circuit_id,
       count(b.race_id) AS races_held_before,
       sum(l.ms)::DOUBLE / sum(l.laps) AS avg_lap_time_ms_before
FROM gold_dim_races r
LEFT JOIN gold_dim_races b
  ON b.circuit_id = r.circuit_id AND (b.season < r.season OR (b.season = r.season AND b."round" < r."round"))
LEFT JOIN (SELECT season, "round", sum(lap_time_ms) AS ms, count(*) AS laps FROM gold_fact_lap_times GROUP BY ALL) l
  ON l.season = b.season AND l."round" = b."round"
GROUP BY r.race_id, r.season, r."round", r.circuit_id
