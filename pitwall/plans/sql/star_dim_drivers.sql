-- Warehouse drivers: first _line per driver id ('' as NULL), keys 1..n in _line order.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY _line) AS BIGINT) AS driver_key, driver_id, code, permanent_number,
       full_name, given_name, family_name, CAST(TRY_STRPTIME(date_of_birth, '%Y-%m-%d') AS DATE) AS date_of_birth,
       nationality
FROM (
    SELECT NULLIF(driver_id, '') AS driver_id, NULLIF(code, '') AS code,
           NULLIF(permanent_number, '') AS permanent_number, NULLIF(given_name, '') AS given_name,
           NULLIF(family_name, '') AS family_name, NULLIF(full_name, '') AS full_name,
           NULLIF(date_of_birth, '') AS date_of_birth, NULLIF(nationality, '') AS nationality, _line
    FROM drivers
) d
WHERE driver_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY driver_id ORDER BY _line) = 1
