SELECT (row_number() OVER (ORDER BY avg(total_delay) DESC, op_unique_carrier))::INT AS position,
       op_unique_carrier, count(*) AS flights, avg(total_delay) AS mean_total_delay
FROM $operated_flights
GROUP BY op_unique_carrier
