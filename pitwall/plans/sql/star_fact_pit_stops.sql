-- Warehouse stops: every raw stop row, race and driver keys, duration as text.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p._line) AS BIGINT) AS pitstop_key, dr.race_key, dd.driver_key,
       p.stop AS stop_number, p.lap, p.time AS time_of_day, p.duration
FROM (SELECT season, round, NULLIF(driver_id, '') AS driver_id, stop, lap, NULLIF(time, '') AS time,
             NULLIF(duration, '') AS duration, _line FROM pit_stops) p
LEFT JOIN star_dim_races dr ON p.season = dr.season AND p.round = dr.round
LEFT JOIN star_dim_drivers dd ON p.driver_id = dd.driver_id
