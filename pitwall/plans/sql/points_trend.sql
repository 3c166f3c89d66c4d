-- Points awarded per season.
SELECT season, SUM(total_points) AS total_points, CAST(COUNT(*) AS BIGINT) AS drivers,
       CAST(COUNT(*) FILTER (WHERE total_points > 0) AS BIGINT) AS scoring_drivers
FROM agg_driver_season_stats
GROUP BY season
