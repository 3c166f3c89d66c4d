-- Accuracy of the grid rule on the latest season, per target.
SELECT 'top10_finish' AS target, CAST(MAX(season) AS INTEGER) AS test_season, CAST(COUNT(*) AS BIGINT) AS test_rows,
       AVG(CASE WHEN (CASE WHEN grid_position <= 10 THEN 1 ELSE 0 END) = top10_finish THEN 1.0 ELSE 0.0 END)
           AS baseline_accuracy
FROM training_dataset WHERE season = (SELECT MAX(season) FROM training_dataset)
UNION ALL
SELECT 'podium_finish', CAST(MAX(season) AS INTEGER), CAST(COUNT(*) AS BIGINT),
       AVG(CASE WHEN (CASE WHEN grid_position <= 3 THEN 1 ELSE 0 END) = podium_finish THEN 1.0 ELSE 0.0 END)
FROM training_dataset WHERE season = (SELECT MAX(season) FROM training_dataset)
