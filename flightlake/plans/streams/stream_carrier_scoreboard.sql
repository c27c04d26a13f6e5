SELECT airline_code, date_trunc('month', full_date)::DATE AS year_month, count(*) AS flights,
       count(*) FILTER (total_delay <= 0) AS on_time_flights, avg(total_delay) AS mean_total_delay,
       first(flight_id ORDER BY total_delay DESC, flight_id) AS worst_flight_id
FROM $wide_facts
WHERE cancelled IS NOT TRUE AND full_date IS NOT NULL AND airline_code IS NOT NULL
GROUP BY 1, 2
