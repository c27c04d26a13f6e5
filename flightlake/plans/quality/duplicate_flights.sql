SELECT year, month, day_of_month, day_of_week, op_unique_carrier, origin, dest,
       dep_time, arr_time, dep_delay, arr_delay, cancelled, diverted,
       count(*) AS copies, count(DISTINCT whole_row) AS variants
FROM flights AS whole_row
GROUP BY ALL
HAVING count(*) > 1
