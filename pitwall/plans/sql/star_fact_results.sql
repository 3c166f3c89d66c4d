-- Warehouse results: first _line per entry (NULL parts equal), five looked-up keys, DECIMAL(5,2) points.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY f._line) AS BIGINT) AS result_key,
       dr.race_key, dd.driver_key, dc.constructor_key, ci.circuit_key, dt.date_key,
       f.grid AS grid_position, f.position AS finish_position, f.position_text,
       TRY_CAST(f.points AS DECIMAL(5, 2)) AS points, f.laps AS laps_completed, f.status, f.fastest_lap_rank,
       f.fastest_lap_time
FROM (
    SELECT season, round, NULLIF(driver_id, '') AS driver_id, NULLIF(constructor_id, '') AS constructor_id,
           grid, position, NULLIF(position_text, '') AS position_text, points, laps, NULLIF(status, '') AS status,
           fastest_lap_rank, NULLIF(fastest_lap_time, '') AS fastest_lap_time, _line
    FROM race_results
    QUALIFY ROW_NUMBER() OVER (PARTITION BY season, round, NULLIF(driver_id, '') ORDER BY _line) = 1
) f
LEFT JOIN (
    SELECT season, round, NULLIF(circuit_id, '') AS circuit_id,
           CAST(TRY_STRPTIME(NULLIF(date, ''), '%Y-%m-%d') AS DATE) AS race_date
    FROM races WHERE season IS NOT NULL AND round IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY season, round ORDER BY _line) = 1
) r ON f.season = r.season AND f.round = r.round
LEFT JOIN star_dim_races dr ON f.season = dr.season AND f.round = dr.round
LEFT JOIN star_dim_drivers dd ON f.driver_id = dd.driver_id
LEFT JOIN star_dim_constructors dc ON f.constructor_id = dc.constructor_id
LEFT JOIN star_dim_circuits ci ON r.circuit_id = ci.circuit_id
LEFT JOIN star_dim_dates dt ON r.race_date = dt.full_date
