-- Pit-stop fact: silver stops with a duration in ms.
SELECT season, round, driver_id, stop_number, lap, time_of_day, duration, duration_ms
FROM silver_pit_stops WHERE duration_ms IS NOT NULL
