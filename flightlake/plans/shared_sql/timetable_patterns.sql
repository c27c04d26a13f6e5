-- Flights and long delays of every combination of one to three timetable attributes.
WITH conditions AS (
    SELECT total_delay > 60 AS is_long,
           list_filter(['carrier=' || op_unique_carrier, 'origin=' || origin, 'dest=' || dest,
                        'month=' || month, 'weekday=' || isodow(flight_date),
                        'hour=' || crs_dep_minute // 60], lambda c: c IS NOT NULL) AS held
    FROM $dated_flights
),
subsets AS (SELECT *, unnest(range(1, 1 << len(held))) AS chosen FROM conditions)
SELECT list_filter(held, lambda c, place: (chosen >> (place - 1)) & 1 = 1) AS conditions,
       count(*) AS flights, count(*) FILTER (is_long) AS long_flights,
       (SELECT count(*) FROM conditions) AS all_flights,
       (SELECT count(*) FROM conditions WHERE is_long) AS all_long
FROM subsets
WHERE bit_count(chosen) <= 3
GROUP BY 1
