WITH timed AS (
    SELECT *, (flight_date - DATE '1970-01-01') * 1440 AS midnight,
           midnight + crs_dep_minute AS leaves,
           midnight + crs_arr_minute + if(crs_arr_minute < crs_dep_minute - 180, 1440, 0) AS lands
    FROM $all_flights
    WHERE leaves IS NOT NULL AND lands IS NOT NULL
),
pairs AS (
    SELECT i.dest AS airport, i.op_unique_carrier, i.year,
           i.cancelled != 0 OR o.cancelled != 0 OR i.diverted != 0 AS is_disrupted,
           o.leaves - i.lands + coalesce(o.dep_delay, 0) - coalesce(i.arr_delay, 0) < 30 AS is_tight
    FROM (SELECT *, midnight + unnest([0, 1440, 2880]) AS onward_midnight FROM timed) i
    JOIN timed o ON o.origin = i.dest AND o.op_unique_carrier = i.op_unique_carrier
                AND o.midnight = i.onward_midnight
    WHERE o.leaves - i.lands BETWEEN 30 AND 180 AND o.dest != i.origin
)
SELECT airport, op_unique_carrier, year, count(*) AS connections,
       count(*) FILTER (is_disrupted) AS disrupted,
       count(*) FILTER (is_tight AND NOT is_disrupted) AS missed,
       (disrupted + missed) / connections AS lost_share
FROM pairs
GROUP BY airport, op_unique_carrier, year
