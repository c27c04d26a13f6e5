-- Dated operated flights in UTC. arr_utc decides an overnight arrival in UTC where it can;
-- clock_arr_utc always decides it by the local clocks.
SELECT f.*,
       d.same_day AS dep_utc,
       if(coalesce(a.same_day < d.same_day, arr_minute < dep_minute), a.next_day, a.same_day)
           AS arr_utc,
       if(arr_minute < dep_minute, a.next_day, a.same_day) AS clock_arr_utc
FROM $dated_flights f
LEFT JOIN $utc_clock d ON d.iata = origin AND d.on_date = flight_date AND d.minute = dep_minute
LEFT JOIN $utc_clock a ON a.iata = dest AND a.on_date = flight_date AND a.minute = arr_minute
