SELECT h.*, count(total_delay) AS flights, avg(total_delay) AS mean_total_delay
FROM $federal_holidays h
LEFT JOIN $dated_flights f ON flight_date = holiday_date
WHERE holiday_date BETWEEN (SELECT min(flight_date) FROM $all_flights)
                       AND (SELECT max(flight_date) FROM $all_flights)
GROUP BY ALL
