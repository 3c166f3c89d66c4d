-- Warehouse constructors: first _line per constructor id, keys 1..n in _line order.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY _line) AS BIGINT) AS constructor_key, constructor_id, name, nationality
FROM (SELECT NULLIF(constructor_id, '') AS constructor_id, NULLIF(name, '') AS name,
             NULLIF(nationality, '') AS nationality, _line FROM constructors) c
WHERE constructor_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY constructor_id ORDER BY _line) = 1
