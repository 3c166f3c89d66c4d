-- Ten circuits with the most races.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_races DESC NULLS LAST, circuit_id NULLS LAST,
                                        country NULLS LAST) AS INTEGER) AS rank,
       circuit_id, country, total_races, seasons_held, first_season, last_season
FROM agg_circuit_stats
QUALIFY rank <= 10
