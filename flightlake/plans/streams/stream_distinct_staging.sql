SELECT DISTINCT year, month, day_of_month, day_of_week, op_unique_carrier, origin, dest,
       dep_time, arr_time, dep_delay, arr_delay, cancelled, diverted
FROM flights
WHERE cancelled = 0
