SELECT origin, dest, count(*) AS estimated_flights, (sum(count(*)) OVER ())::BIGINT AS total_flights
FROM $operated_flights
GROUP BY origin, dest
QUALIFY estimated_flights >= 0.002 * total_flights
