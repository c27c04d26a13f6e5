SELECT flight_date, count(*) AS scheduled_flights,
       count(*) FILTER (cancelled = 0) AS operated_flights,
       count(*) FILTER (cancelled != 0) AS cancelled_flights,
       count(*) FILTER (cancelled = 0 AND diverted != 0) AS diverted_flights,
       avg(total_delay) FILTER (cancelled = 0) AS mean_total_delay
FROM $all_flights
WHERE flight_date IS NOT NULL
GROUP BY flight_date
