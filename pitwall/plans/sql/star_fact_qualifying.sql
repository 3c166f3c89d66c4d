-- Warehouse qualifying: every raw row, race, driver and constructor keys, session times as text.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY q._line) AS BIGINT) AS qual_key, dr.race_key, dd.driver_key,
       dc.constructor_key, q.position, q.q1 AS q1_time, q.q2 AS q2_time, q.q3 AS q3_time
FROM (SELECT season, round, NULLIF(driver_id, '') AS driver_id, NULLIF(constructor_id, '') AS constructor_id,
             position, NULLIF(q1, '') AS q1, NULLIF(q2, '') AS q2, NULLIF(q3, '') AS q3, _line FROM qualifying) q
LEFT JOIN star_dim_races dr ON q.season = dr.season AND q.round = dr.round
LEFT JOIN star_dim_drivers dd ON q.driver_id = dd.driver_id
LEFT JOIN star_dim_constructors dc ON q.constructor_id = dc.constructor_id
