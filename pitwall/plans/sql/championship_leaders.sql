-- Per season, the driver with the most points; ties to more wins, then the smaller driver id.
SELECT season, driver_id, total_points, wins, races_entered
FROM agg_driver_season_stats
WHERE total_points IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY season ORDER BY total_points DESC, wins DESC, driver_id) = 1
