-- The four silver lap rules.
SELECT 'lap_times' AS table_name, "check", CAST(evaluated AS BIGINT) AS evaluated,
       CAST(violations AS BIGINT) AS violations, passed
FROM (
    SELECT 'not_null_driver_id' AS "check", COUNT(*) AS evaluated,
           COUNT(*) FILTER (WHERE driver_id IS NULL) AS violations,
           COUNT(*) FILTER (WHERE driver_id IS NULL) = 0 AS passed FROM silver_lap_times
    UNION ALL
    SELECT 'between_lap_number', COUNT(lap_number), COUNT(*) FILTER (WHERE lap_number NOT BETWEEN 1 AND 100),
           COUNT(lap_number) = 0 OR (COUNT(lap_number) - COUNT(*) FILTER (WHERE lap_number NOT BETWEEN 1 AND 100))
                                    / COUNT(lap_number) >= 1.0 FROM silver_lap_times
    UNION ALL
    SELECT 'between_lap_time_ms', COUNT(lap_time_ms),
           COUNT(*) FILTER (WHERE lap_time_ms NOT BETWEEN 50000 AND 300000),
           COUNT(lap_time_ms) = 0 OR (COUNT(lap_time_ms)
               - COUNT(*) FILTER (WHERE lap_time_ms NOT BETWEEN 50000 AND 300000)) / COUNT(lap_time_ms) >= 0.99
    FROM silver_lap_times
    UNION ALL
    SELECT 'unique_key', COUNT(*),
           COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT season, round, driver_id, lap_number FROM silver_lap_times)),
           COUNT(*) = (SELECT COUNT(*) FROM (SELECT DISTINCT season, round, driver_id, lap_number FROM silver_lap_times))
    FROM silver_lap_times
) c
