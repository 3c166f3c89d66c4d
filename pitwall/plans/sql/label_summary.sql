-- Size and label balance of the training set.
SELECT CAST(COUNT(*) AS BIGINT) AS rows, AVG(top10_finish) AS top10_rate, AVG(podium_finish) AS podium_rate,
       CAST(COUNT(*) FILTER (WHERE is_rookie_or_new_team = 1) AS BIGINT) AS newcomer_rows
FROM training_dataset
