-- The six silver results rules.
SELECT 'race_results' AS table_name, "check", CAST(evaluated AS BIGINT) AS evaluated,
       CAST(violations AS BIGINT) AS violations, passed
FROM (
    SELECT 'not_null_season' AS "check", COUNT(*) AS evaluated, COUNT(*) FILTER (WHERE season IS NULL) AS violations,
           COUNT(*) FILTER (WHERE season IS NULL) = 0 AS passed FROM silver_race_results
    UNION ALL
    SELECT 'not_null_driver_id', COUNT(*), COUNT(*) FILTER (WHERE driver_id IS NULL),
           COUNT(*) FILTER (WHERE driver_id IS NULL) = 0 FROM silver_race_results
    UNION ALL
    SELECT 'not_null_status', COUNT(*), COUNT(*) FILTER (WHERE status IS NULL),
           COUNT(*) FILTER (WHERE status IS NULL) = 0 FROM silver_race_results
    UNION ALL
    SELECT 'between_position', COUNT(position), COUNT(*) FILTER (WHERE position NOT BETWEEN 1 AND 24),
           COUNT(position) = 0 OR (COUNT(position) - COUNT(*) FILTER (WHERE position NOT BETWEEN 1 AND 24))
                                  / COUNT(position) >= 0.95 FROM silver_race_results
    UNION ALL
    SELECT 'between_points', COUNT(points), COUNT(*) FILTER (WHERE points NOT BETWEEN 0 AND 26),
           COUNT(points) = 0 OR (COUNT(points) - COUNT(*) FILTER (WHERE points NOT BETWEEN 0 AND 26))
                                / COUNT(points) >= 1.0 FROM silver_race_results
    UNION ALL
    SELECT 'unique_key', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT season, round, driver_id
                                                                   FROM silver_race_results)),
           COUNT(*) = (SELECT COUNT(*) FROM (SELECT DISTINCT season, round, driver_id FROM silver_race_results))
    FROM silver_race_results
) c
