-- Silver drivers without lineage: latest _line per driver, typed birth date, blank code as NULL.
SELECT driver_id, NULLIF(code, '') AS code, permanent_number, given_name, family_name, full_name,
       CAST(TRY_STRPTIME(date_of_birth, '%Y-%m-%d') AS DATE) AS date_of_birth, nationality
FROM drivers
WHERE driver_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY driver_id ORDER BY _line DESC) = 1
