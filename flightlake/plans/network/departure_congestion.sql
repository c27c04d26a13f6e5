WITH departures AS (
    SELECT *, count(*) OVER (
        PARTITION BY origin ORDER BY flight_date::TIMESTAMP + to_minutes(crs_dep_minute)
        RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 30 MINUTES FOLLOWING
    ) - 1 AS nearby_departures
    FROM $all_flights
    WHERE flight_date IS NOT NULL AND crs_dep_minute IS NOT NULL
)
SELECT origin, nearby_departures, count(*) AS flights,
       avg(dep_delay) FILTER (cancelled = 0) AS mean_dep_delay
FROM departures
GROUP BY ALL
