-- Warehouse races: first _line per (season, round), typed date, keys in _line order.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY _line) AS BIGINT) AS race_key, season, round, race_name,
       CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS race_date, circuit_id
FROM (SELECT season, round, NULLIF(race_name, '') AS race_name, NULLIF(date, '') AS date,
             NULLIF(circuit_id, '') AS circuit_id, _line FROM races) r
WHERE season IS NOT NULL AND round IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY season, round ORDER BY _line) = 1
