WITH RECURSIVE hub AS (
    SELECT origin FROM flights GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
),
usable AS (SELECT * FROM $dated_flights WHERE diverted = 0 AND arr_minute > dep_minute),
journeys(flight_date, airport, arrival) AS (
    SELECT flight_date, dest, arr_minute FROM usable WHERE origin = (SELECT origin FROM hub)
    UNION
    SELECT u.flight_date, dest, arr_minute
    FROM journeys j
    JOIN usable u ON u.flight_date = j.flight_date AND origin = airport
                 AND dep_minute >= arrival + 30
)
SELECT flight_date, airport, min(arrival) AS arrival_minute
FROM journeys
WHERE airport != (SELECT origin FROM hub)
GROUP BY ALL
