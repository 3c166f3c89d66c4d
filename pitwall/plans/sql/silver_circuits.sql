-- Silver circuits without lineage: latest _line per circuit.
SELECT circuit_id, circuit_name, locality, country, CAST(lat AS DOUBLE) AS lat, CAST(long AS DOUBLE) AS long
FROM circuits
WHERE circuit_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY circuit_id ORDER BY _line DESC) = 1
