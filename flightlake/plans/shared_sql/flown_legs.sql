-- The legs that a known aircraft flew at a known time, each once.
SELECT * FROM aircraft_legs
WHERE cancelled = 0 AND aircraft_id IS NOT NULL AND crs_dep_utc IS NOT NULL
QUALIFY leg_id = min(leg_id) OVER (PARTITION BY aircraft_id, crs_dep_utc)
