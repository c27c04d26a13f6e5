SELECT year, count(*) AS flights, avg(total_delay) AS mean_total_delay
FROM $operated_flights
GROUP BY year
