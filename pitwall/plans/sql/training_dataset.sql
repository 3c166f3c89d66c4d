-- Feature rows with a grid, a finish and a qualifying position.
SELECT * FROM race_feature_table
WHERE grid_position IS NOT NULL AND finish_position IS NOT NULL AND qualifying_position IS NOT NULL
