-- Ten drivers with the most wins over all seasons.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY wins DESC, driver_id) AS INTEGER) AS rank, driver_id, wins, seasons_raced
FROM (SELECT driver_id, CAST(SUM(wins) AS BIGINT) AS wins, CAST(COUNT(DISTINCT season) AS BIGINT) AS seasons_raced
      FROM agg_driver_season_stats GROUP BY driver_id) t
QUALIFY rank <= 10
