-- Silver races without lineage: latest _line per (season, round), typed date, blanks as NULL.
SELECT season, round, race_name, circuit_id, NULLIF(circuit_name, '') AS circuit_name, country, locality,
       CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS race_date, NULLIF(time, '') AS time
FROM races
WHERE season IS NOT NULL AND round IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY season, round ORDER BY _line DESC) = 1
