WITH legs AS (
    SELECT *, row_number() OVER (PARTITION BY aircraft_id ORDER BY crs_dep_utc) AS place
    FROM $flown_legs
)
SELECT b.origin AS airport, b.op_unique_carrier,
       least(floor(epoch(b.crs_dep_utc - a.crs_arr_utc) / 900) * 15, 180)::INTEGER AS ground_band,
       count(*) AS turns,
       count(*) FILTER (a.arr_delay > 15) AS late_arrivals,
       count(*) FILTER (a.arr_delay > 15 AND b.dep_delay > 15) AS passed_on,
       avg(a.arr_delay::BIGINT - b.dep_delay) FILTER (a.arr_delay > 15) AS mean_recovered_minutes
FROM legs a
JOIN legs b ON b.aircraft_id = a.aircraft_id AND b.place = a.place + 1 AND b.origin = a.dest
WHERE a.diverted = 0 AND a.crs_arr_utc <= b.crs_dep_utc
  AND a.arr_delay IS NOT NULL AND b.dep_delay IS NOT NULL
GROUP BY ALL
