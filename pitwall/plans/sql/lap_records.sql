-- Every circuit ranked by fastest lap, NULL last.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY fastest_lap_ms NULLS LAST, circuit_id NULLS LAST,
                                        country NULLS LAST) AS INTEGER) AS rank,
       circuit_id, country, fastest_lap_ms, avg_lap_time_ms, total_races, first_season, last_season
FROM agg_circuit_stats
