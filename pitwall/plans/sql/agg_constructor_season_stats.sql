-- Per (season, constructor) statistics; the DNF rate rounds half up to one decimal.
SELECT season, constructor_id, drivers_used, race_entries, wins, podiums, total_points, avg_finish_position,
       finishes, dnfs,
       CAST((2000 * dnfs + race_entries) // (2 * race_entries) AS DOUBLE) / 10.0 AS dnf_rate_pct
FROM (
    SELECT season, constructor_id,
           CAST(COUNT(DISTINCT driver_id) AS BIGINT) AS drivers_used,
           CAST(COUNT(*) AS BIGINT) AS race_entries,
           CAST(COUNT(*) FILTER (WHERE finish_position = 1) AS BIGINT) AS wins,
           CAST(COUNT(*) FILTER (WHERE finish_position <= 3) AS BIGINT) AS podiums,
           SUM(CAST(points AS DOUBLE)) AS total_points,
           AVG(finish_position) AS avg_finish_position,
           CAST(COUNT(*) FILTER (WHERE status = 'Finished') AS BIGINT) AS finishes,
           CAST(COUNT(*) FILTER (WHERE is_classified = FALSE) AS BIGINT) AS dnfs
    FROM gold_fact_race_results
    GROUP BY season, constructor_id
) s
