-- For each known airport, date and clock minute in use: that local time in UTC, and the same clock
-- time on the next day. DuckDB takes the second occurrence of a repeated hour, hence the step back.
WITH used AS (
    SELECT DISTINCT flight_date,
           unnest([origin, origin, dest, dest, dest]) AS iata,
           unnest([crs_dep_minute, dep_minute, crs_arr_minute, arr_minute, 0]) AS minute
    FROM $all_flights
),
instants AS (
    SELECT used.*, name AS zone, days_later,
           (flight_date + days_later)::TIMESTAMP + to_minutes(minute) AS clock,
           timezone('UTC', timezone(name, clock)) AS utc
    FROM used
    JOIN airport_zones USING (iata)
    JOIN pg_timezone_names() ON name = zone_name,
    LATERAL (SELECT unnest([0, 1]) AS days_later)
),
first_occurrences AS (
    SELECT *, if(timezone(zone, timezone('UTC', utc - INTERVAL 1 HOUR)) = clock,
                 utc - INTERVAL 1 HOUR, utc) AS first_utc
    FROM instants
)
SELECT iata, flight_date AS on_date, minute,
       max(first_utc) FILTER (days_later = 0) AS same_day,
       max(first_utc) FILTER (days_later = 1) AS next_day
FROM first_occurrences
GROUP BY ALL
