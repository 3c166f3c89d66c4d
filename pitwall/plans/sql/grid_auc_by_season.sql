-- ROC area of -grid per season and target, by brute force over (positive, negative) pairs.
WITH rows AS (
    SELECT season, grid_position, 'top10_finish' AS target, top10_finish AS label FROM training_dataset
    UNION ALL
    SELECT season, grid_position, 'podium_finish', podium_finish FROM training_dataset
), counts AS (
    SELECT season, target, CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
           CAST(COUNT(*) FILTER (WHERE label = 0) AS BIGINT) AS negatives
    FROM rows GROUP BY season, target
), pairs AS (
    SELECT p.season, p.target,
           SUM(CASE WHEN p.grid_position < n.grid_position THEN 1.0
                    WHEN p.grid_position = n.grid_position THEN 0.5 ELSE 0.0 END) AS wins
    FROM rows p JOIN rows n ON p.season = n.season AND p.target = n.target AND p.label = 1 AND n.label = 0
    GROUP BY p.season, p.target
)
SELECT c.season, c.target, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN pr.wins / (c.positives * c.negatives) END AS auc
FROM counts c LEFT JOIN pairs pr ON c.season = pr.season AND c.target = pr.target
