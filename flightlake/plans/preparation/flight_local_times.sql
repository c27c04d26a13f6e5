SELECT flight_date, op_unique_carrier, origin, dest, dep_time, arr_time, dep_minute, arr_minute,
       flight_date::TIMESTAMP + to_minutes(dep_minute) AS dep_local,
       flight_date::TIMESTAMP + to_minutes(arr_minute + if(arr_minute < dep_minute, 1440, 0))
           AS arr_local,
       date_sub('minute', dep_local, arr_local) AS wall_clock_minutes
FROM $all_flights
