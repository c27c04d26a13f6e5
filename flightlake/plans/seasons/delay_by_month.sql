SELECT number::INT AS position, monthname(make_date(2024, number, 1)) AS month_name,
       count(total_delay) AS flights, avg(total_delay) AS mean_total_delay
FROM range(1, 13) AS months(number)
LEFT JOIN $dated_flights f ON month = number
GROUP BY number
