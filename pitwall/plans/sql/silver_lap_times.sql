-- Silver laps without lineage: ms by the clock rule, range filter first, then latest _line per lap key.
SELECT lap_number, driver_id, position, lap_time, season, round, lap_time_ms
FROM (
    SELECT lap_number, driver_id, position, time AS lap_time, season, round, _line,
           CASE WHEN len(string_split(time, ':')) >= 2 THEN TRY_CAST(trunc(
               (CASE WHEN regexp_full_match(trim(string_split(time, ':')[1]), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(string_split(time, ':')[1]) AS BIGINT) END) * 60000
               + TRY_CAST(string_split(time, ':')[2] AS DOUBLE) * 1000) AS INTEGER) END AS lap_time_ms
    FROM lap_times
) l
WHERE (lap_time_ms IS NULL OR lap_time_ms BETWEEN 50000 AND 300000)
  AND season IS NOT NULL AND driver_id IS NOT NULL AND lap_number IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY season, round, driver_id, lap_number ORDER BY _line DESC) = 1
