WITH known AS (SELECT iata, zone_name FROM airport_zones JOIN pg_timezone_names() ON name = zone_name),
unlisted AS (SELECT unnest([origin, dest]) AS airport FROM flights EXCEPT SELECT iata FROM airport_zones),
clocks AS (
    SELECT if(origin = iata, dest, origin) AS airport, iata AS partner, dest = iata AS outward,
           candidate,
           [{zone: if(outward, candidate, zone_name), clock: flight_date + to_minutes(crs_dep_minute)},
            {zone: if(outward, zone_name, candidate), clock: flight_date + to_minutes(crs_arr_minute)}]
               AS ends
    FROM (SELECT *, unnest([origin, dest]) AS iata FROM $all_flights)
    JOIN known USING (iata),
    (SELECT DISTINCT zone_name AS candidate FROM known)
    WHERE airport IN (FROM unlisted)
      AND flight_date IS NOT NULL AND crs_dep_minute IS NOT NULL AND crs_arr_minute IS NOT NULL
),
-- DuckDB takes the second occurrence of a repeated hour, hence the step back.
durations AS (
    SELECT *,
           [epoch(timezone(e.zone, e.clock))::BIGINT - if(
                timezone(e.zone, timezone(e.zone, e.clock) - INTERVAL 1 HOUR) = e.clock, 3600, 0
            ) FOR e IN ends] AS seconds,
           ((seconds[2] - seconds[1]) // 60 % 1440 + 1440) % 1440 AS minutes
    FROM clocks
),
gaps AS (
    SELECT airport, candidate, count(*) AS weight,
           abs(floor(avg(minutes) FILTER (outward)) - floor(avg(minutes) FILTER (NOT outward))) AS gap
    FROM durations
    GROUP BY airport, candidate, partner
    HAVING gap IS NOT NULL
),
best AS (
    SELECT airport, sum(weight)::BIGINT AS counted,
           sum(weight * gap) / sum(weight) AS mismatch_minutes, candidate AS zone_name
    FROM gaps
    GROUP BY airport, candidate
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY mismatch_minutes, candidate) = 1
)
SELECT airport, coalesce(counted, 0) AS flights, mismatch_minutes, zone_name
FROM unlisted LEFT JOIN best USING (airport)
