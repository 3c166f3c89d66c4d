-- Warehouse circuits: first _line per circuit id, DECIMAL(9,6) coordinates, keys in _line order.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY _line) AS BIGINT) AS circuit_key, circuit_id, circuit_name, locality,
       country, TRY_CAST(lat AS DECIMAL(9, 6)) AS lat, TRY_CAST(long AS DECIMAL(9, 6)) AS long
FROM (SELECT NULLIF(circuit_id, '') AS circuit_id, NULLIF(circuit_name, '') AS circuit_name,
             NULLIF(locality, '') AS locality, NULLIF(country, '') AS country, lat, long, _line FROM circuits) c
WHERE circuit_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY circuit_id ORDER BY _line) = 1
