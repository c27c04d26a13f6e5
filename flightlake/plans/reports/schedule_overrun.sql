WITH durations AS (
    SELECT op_unique_carrier, origin, dest, date_sub('minute', dep_utc, arr_utc) AS elapsed,
           date_sub('minute', d.same_day, if(a.same_day < d.same_day, a.next_day, a.same_day))
               AS scheduled
    FROM $timed_flights f
    JOIN $utc_clock d ON d.iata = origin AND d.on_date = flight_date AND d.minute = crs_dep_minute
    JOIN $utc_clock a ON a.iata = dest AND a.on_date = flight_date AND a.minute = crs_arr_minute
    WHERE dep_utc IS NOT NULL AND arr_utc IS NOT NULL
)
SELECT op_unique_carrier, origin, dest, count(*) AS flights,
       count(*) FILTER (elapsed > scheduled) AS overrun_flights,
       avg(scheduled) AS mean_scheduled_minutes, avg(elapsed) AS mean_elapsed_minutes,
       avg(elapsed - scheduled) AS mean_overrun_minutes
FROM durations
GROUP BY ALL
