-- Silver results without lineage: unclassified positions nulled, classification flag.
SELECT season, round, race_name, driver_id, constructor_id, grid,
       CASE WHEN position_text IN ('R', 'D', 'E', 'W', 'F', 'N') THEN NULL ELSE position END AS position,
       position_text, points, laps, status, fastest_lap_rank, NULLIF(fastest_lap_time, '') AS fastest_lap_time,
       regexp_full_match(position_text, '[0-9]+') AS is_classified
FROM race_results
WHERE season IS NOT NULL AND round IS NOT NULL AND driver_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY season, round, driver_id ORDER BY _line DESC) = 1
