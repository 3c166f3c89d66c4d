-- Top ten drivers of the latest season having points.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_points DESC NULLS LAST, driver_id NULLS LAST) AS INTEGER) AS rank,
       season, driver_id, total_points, wins, podiums
FROM agg_driver_season_stats
WHERE season = (SELECT MAX(season) FROM agg_driver_season_stats WHERE total_points IS NOT NULL)
QUALIFY rank <= 10
