-- Lap fact: silver laps with a time in ms.
SELECT season, round, driver_id, lap_number, position, lap_time, lap_time_ms
FROM silver_lap_times WHERE lap_time_ms IS NOT NULL
