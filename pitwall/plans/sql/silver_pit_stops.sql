-- Silver pit stops without lineage: duration in ms from seconds text; round may be NULL.
SELECT season, round, driver_id, stop AS stop_number, lap, time AS time_of_day, duration,
       TRY_CAST(trunc(TRY_CAST(duration AS DOUBLE) * 1000) AS INTEGER) AS duration_ms
FROM pit_stops
WHERE season IS NOT NULL AND driver_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY season, round, driver_id, stop ORDER BY _line DESC) = 1
