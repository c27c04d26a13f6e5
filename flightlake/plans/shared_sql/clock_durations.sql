-- Dated operated flights whose missing arrival clock is read as midnight and whose overnight
-- arrivals are decided by the local clocks.
WITH filled AS (SELECT *, if(arr_time IS NULL, 0, arr_minute) AS landing FROM $dated_flights)
SELECT f.*,
       flight_date::TIMESTAMP + to_minutes(dep_minute) AS dep_local,
       flight_date::TIMESTAMP + to_minutes(landing + if(landing < dep_minute, 1440, 0))
           AS arr_local,
       d.same_day AS dep_utc,
       if(landing < dep_minute, a.next_day, a.same_day) AS arr_utc,
       date_sub('minute', dep_utc, arr_utc) AS elapsed_minutes
FROM filled f
LEFT JOIN $utc_clock d ON d.iata = origin AND d.on_date = flight_date AND d.minute = dep_minute
LEFT JOIN $utc_clock a ON a.iata = dest AND a.on_date = flight_date AND a.minute = landing
