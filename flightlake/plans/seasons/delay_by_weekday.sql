-- 2024 began on a Monday.
SELECT number::INT AS position, dayname(make_date(2024, 1, number)) AS day_name,
       count(total_delay) AS flights, avg(total_delay) AS mean_total_delay
FROM range(1, 8) AS weekdays(number)
LEFT JOIN $dated_flights f ON isodow(flight_date) = number
GROUP BY number
