-- Race-entry fact: silver results full-outer-joined to silver qualifying on the entry key.
SELECT race_id || '_' || driver_id AS result_id, race_id, season, round, driver_id, constructor_id,
       grid_position, finish_position, position_text, points, laps_completed, status, fastest_lap_rank,
       fastest_lap_time, is_classified, qualifying_position, q1_ms, q2_ms, q3_ms
FROM (
    SELECT CAST(COALESCE(r.season, q.season) AS VARCHAR) || '_' ||
             CASE WHEN length(CAST(COALESCE(r.round, q.round) AS VARCHAR)) < 2
                  THEN lpad(CAST(COALESCE(r.round, q.round) AS VARCHAR), 2, '0')
                  ELSE CAST(COALESCE(r.round, q.round) AS VARCHAR) END AS race_id,
           COALESCE(r.season, q.season) AS season, COALESCE(r.round, q.round) AS round,
           COALESCE(r.driver_id, q.driver_id) AS driver_id,
           COALESCE(r.constructor_id, q.constructor_id) AS constructor_id,
           r.grid AS grid_position, r.position AS finish_position, r.position_text, r.points,
           r.laps AS laps_completed, r.status, r.fastest_lap_rank, r.fastest_lap_time, r.is_classified,
           q.position AS qualifying_position, q.q1_ms, q.q2_ms, q.q3_ms
    FROM silver_race_results r
    FULL OUTER JOIN silver_qualifying q
      ON r.season = q.season AND r.round = q.round AND r.driver_id = q.driver_id
) j
