-- Silver qualifying without lineage: session times in ms by the clock rule (m:ss.mmm, third part ignored).
SELECT season, round, driver_id, constructor_id, position, q1, q2, q3,
       CASE WHEN len(string_split(q1, ':')) >= 2 THEN TRY_CAST(trunc(
           (CASE WHEN regexp_full_match(trim(string_split(q1, ':')[1]), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(string_split(q1, ':')[1]) AS BIGINT) END) * 60000
           + TRY_CAST(string_split(q1, ':')[2] AS DOUBLE) * 1000) AS INTEGER) END AS q1_ms,
       CASE WHEN len(string_split(q2, ':')) >= 2 THEN TRY_CAST(trunc(
           (CASE WHEN regexp_full_match(trim(string_split(q2, ':')[1]), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(string_split(q2, ':')[1]) AS BIGINT) END) * 60000
           + TRY_CAST(string_split(q2, ':')[2] AS DOUBLE) * 1000) AS INTEGER) END AS q2_ms,
       CASE WHEN len(string_split(q3, ':')) >= 2 THEN TRY_CAST(trunc(
           (CASE WHEN regexp_full_match(trim(string_split(q3, ':')[1]), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(string_split(q3, ':')[1]) AS BIGINT) END) * 60000
           + TRY_CAST(string_split(q3, ':')[2] AS DOUBLE) * 1000) AS INTEGER) END AS q3_ms
FROM qualifying
WHERE season IS NOT NULL AND round IS NOT NULL AND driver_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY season, round, driver_id ORDER BY _line DESC) = 1
