-- Warehouse dates: every distinct parseable race date, keyed in date order, with calendar parts.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY full_date) AS BIGINT) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(day(full_date) AS INTEGER) AS day,
       monthname(full_date) AS month_name, dayofweek(full_date) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS full_date FROM races) d
WHERE full_date IS NOT NULL
