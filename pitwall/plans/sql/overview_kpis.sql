-- Headline counts for the dashboard.
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM gold_dim_races) AS races,
       (SELECT CAST(COUNT(DISTINCT season) AS BIGINT) FROM gold_dim_races) AS seasons,
       (SELECT CAST(COUNT(DISTINCT driver_id) AS BIGINT) FROM gold_fact_race_results) AS drivers,
       (SELECT CAST(COUNT(DISTINCT constructor_id) AS BIGINT) FROM gold_fact_race_results) AS constructors
