WITH RECURSIVE routes AS (
    SELECT DISTINCT origin, dest FROM flights WHERE cancelled = 0 AND diverted = 0
),
reached(origin, dest, legs) USING KEY (origin, dest) AS (
    SELECT origin, dest, 1 FROM routes
    UNION ALL
    SELECT DISTINCT r.origin, onward.dest, r.legs + 1
    FROM reached r JOIN routes onward ON onward.origin = r.dest
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reached known
        WHERE known.origin = r.origin AND known.dest = onward.dest)
)
SELECT * FROM reached WHERE origin != dest
