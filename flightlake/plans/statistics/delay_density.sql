WITH shape AS (
    SELECT min(total_delay) AS low, max(total_delay) AS high, count(*) AS n,
           stddev_samp(total_delay) * pow(count(*), -0.2) AS bandwidth
    FROM $operated_flights HAVING low < high
),
seen AS (SELECT total_delay AS minutes, count(*) AS copies FROM $operated_flights GROUP BY 1),
points AS (SELECT *, unnest(range(1, 201)) AS point FROM shape),
grid AS (SELECT *, low + (point - 1) * (high - low) / 199 AS x FROM points),
curve AS (
    SELECT *, (SELECT sum(copies * exp(-pow((x - minutes) / bandwidth, 2) / 2)) FROM seen)
              / (n * bandwidth * sqrt(2 * pi())) AS height
    FROM grid
)
SELECT point::INT AS point, x AS total_delay, if(height < 1e-15, 0, height) AS density, bandwidth
FROM curve
