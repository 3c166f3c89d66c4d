-- Every circuit with its coordinates and races held.
SELECT c.circuit_id, c.circuit_name, c.country, c.lat, c.long,
       CAST(COALESCE((SELECT SUM(s.total_races) FROM agg_circuit_stats s WHERE s.circuit_id = c.circuit_id), 0)
            AS BIGINT) AS total_races
FROM gold_dim_circuits c
