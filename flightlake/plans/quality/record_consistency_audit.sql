WITH outcomes AS (
    SELECT op_unique_carrier,
           flight_date IS NOT NULL AS real_date,
           isodow(flight_date) = day_of_week AS weekday,
           (dep_delay::BIGINT + crs_dep_minute - dep_minute) % 1440 = 0 AS dep_clock,
           (arr_delay::BIGINT + crs_arr_minute - arr_minute) % 1440 = 0 AS arr_clock,
           CASE WHEN causes IS NOT NULL THEN causes IS NOT DISTINCT FROM arr_delay END AS cause_sum,
           (cancellation_code IS NULL) = (cancelled = 0) AS cancellation_code,
           cancelled = 0 OR diverted = 0 AS status
    FROM (SELECT *, list_sum([carrier_delay, weather_delay, nas_delay, security_delay,
                              late_aircraft_delay]) AS causes
          FROM $all_flights)
)
SELECT op_unique_carrier, rule, count(holds) AS checked, count(*) FILTER (NOT holds) AS failed
FROM outcomes
UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS(* EXCLUDE (op_unique_carrier))))
GROUP BY ALL
