-- Race dimension: composite race id (round padded to at least two digits), year and month.
SELECT CAST(season AS VARCHAR) || '_' ||
         CASE WHEN length(CAST(round AS VARCHAR)) < 2 THEN lpad(CAST(round AS VARCHAR), 2, '0')
              ELSE CAST(round AS VARCHAR) END AS race_id,
       season, round, race_name, circuit_id, country, race_date,
       CAST(year(race_date) AS INTEGER) AS race_year, CAST(month(race_date) AS INTEGER) AS race_month
FROM silver_races
