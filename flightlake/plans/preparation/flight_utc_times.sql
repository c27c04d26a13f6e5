SELECT flight_date, op_unique_carrier, origin, dest, o.zone_name AS origin_tz,
       t.zone_name AS dest_tz, dep_utc, arr_utc,
       date_sub('minute', dep_utc, arr_utc) AS elapsed_minutes
FROM $timed_flights f
LEFT JOIN airport_zones o ON o.iata = origin
LEFT JOIN airport_zones t ON t.iata = dest
