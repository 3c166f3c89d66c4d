-- Laps of each stint, counted by the pit laps before each lap, with a least-squares line over them.
WITH pits AS (
    SELECT DISTINCT season, "round", driver_id, lap FROM silver_pit_stops WHERE "round" IS NOT NULL AND lap IS NOT NULL
), cut AS (
    SELECT l.*, 1 + (SELECT count(*) FROM pits p WHERE p.season = l.season AND p."round" = l."round"
                     AND p.driver_id = l.driver_id AND p.lap < l.lap_number) AS stint
    FROM gold_fact_lap_times l
    WHERE (l.season, l."round") IN (SELECT (season, "round") FROM pits)
      AND (l.season, l."round", l.driver_id, l.lap_number) NOT IN (SELECT (season, "round", driver_id, lap) FROM pits)
), stints AS (
    SELECT season, "round", driver_id, stint::INT AS stint, count(*) AS laps, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
           avg(lap_time_ms) AS mean_lap_ms, avg(lap_number) AS middle,
           CASE WHEN count(*) > 1 THEN regr_slope(lap_time_ms, lap_number) ELSE 0 END AS slope
    FROM cut GROUP BY ALL
)
SELECT season, "round", driver_id, stint, laps, first_lap, last_lap, mean_lap_ms,
       mean_lap_ms + slope * (first_lap - middle) AS fitted_first_ms, mean_lap_ms + slope * (last_lap - middle) AS fitted_last_ms
FROM stints
