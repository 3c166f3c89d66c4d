-- Each driver's sector times beside those of the lap's leader.
WITH laps AS (
    SELECT * FROM silver_lap_times WHERE "round" IS NOT NULL
), leaders AS (
    SELECT season, "round", lap_number, driver_id AS leader_id FROM laps WHERE position IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, "round", lap_number ORDER BY position, driver_id) = 1
), sectors AS (
    SELECT season, "round", driver_id, lap_number, CASE WHEN sector_1_ms > 0 THEN sector_1_ms END AS t1,
           CASE WHEN sector_2_ms > 0 THEN sector_2_ms END AS t2, CASE WHEN sector_3_ms > 0 THEN sector_3_ms END AS t3
    FROM sector_times WHERE season IS NOT NULL AND "round" IS NOT NULL AND driver_id IS NOT NULL AND lap_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, "round", driver_id, lap_number ORDER BY _line DESC) = 1
), gaps AS (
    SELECT l.season, l."round", l.lap_number, l.driver_id, d.leader_id, s.t1 - a.t1 AS gap_1_ms, s.t2 - a.t2 AS gap_2_ms, s.t3 - a.t3 AS gap_3_ms
    FROM laps l
    JOIN sectors s USING (season, "round", driver_id, lap_number)
    LEFT JOIN leaders d ON d.season = l.season AND d."round" = l."round" AND d.lap_number = l.lap_number
    LEFT JOIN sectors a ON a.season = l.season AND a."round" = l."round" AND a.lap_number = l.lap_number AND a.driver_id = d.leader_id
)
SELECT *, CASE greatest(coalesce(gap_1_ms, 0), coalesce(gap_2_ms, 0), coalesce(gap_3_ms, 0), 0)
            WHEN 0 THEN NULL WHEN gap_1_ms THEN 1 WHEN gap_2_ms THEN 2 WHEN gap_3_ms THEN 3 END AS worst_sector
FROM gaps
