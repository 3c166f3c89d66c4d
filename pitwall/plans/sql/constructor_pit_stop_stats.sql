-- Per (season, constructor) pit-stop counts and durations; unmatched stops under a NULL constructor.
SELECT p.season, r.constructor_id, COUNT(*) AS stops, COUNT(p.duration_ms) AS timed_stops,
       quantile_cont(p.duration_ms, 0.5) AS median_stop_ms, AVG(p.duration_ms) AS avg_stop_ms,
       MIN(p.duration_ms) AS best_stop_ms
FROM silver_pit_stops p
LEFT JOIN silver_race_results r ON p.season = r.season AND p.round = r.round AND p.driver_id = r.driver_id
GROUP BY p.season, r.constructor_id
