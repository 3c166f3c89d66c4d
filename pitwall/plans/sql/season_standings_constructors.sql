-- Top ten constructors of the latest season having points.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_points DESC NULLS LAST, constructor_id NULLS LAST) AS INTEGER) AS rank,
       season, constructor_id, total_points, wins, dnf_rate_pct
FROM agg_constructor_season_stats
WHERE season = (SELECT MAX(season) FROM agg_constructor_season_stats WHERE total_points IS NOT NULL)
QUALIFY rank <= 10
