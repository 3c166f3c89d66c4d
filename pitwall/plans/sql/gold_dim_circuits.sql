-- Circuit dimension: silver circuits without lineage.
SELECT circuit_id, circuit_name, locality, country, lat, long FROM silver_circuits
