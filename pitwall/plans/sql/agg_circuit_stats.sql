-- Per (circuit, country): races held and lap statistics over all matched laps.
SELECT r.circuit_id, r.country,
       CAST(COUNT(DISTINCT r.season) AS BIGINT) AS seasons_held,
       CAST(COUNT(DISTINCT r.race_id) AS BIGINT) AS total_races,
       MIN(r.season) AS first_season, MAX(r.season) AS last_season,
       AVG(l.lap_time_ms) AS avg_lap_time_ms, MIN(l.lap_time_ms) AS fastest_lap_ms
FROM gold_dim_races r
LEFT JOIN gold_fact_lap_times l ON r.season = l.season AND r.round = l.round
GROUP BY r.circuit_id, r.country
