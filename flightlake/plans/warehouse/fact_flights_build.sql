WITH airports AS (
    SELECT source_airport_id, row_number() OVER (ORDER BY source_airport_id) AS id
    FROM $airport_mentions WHERE source_airport_id IS NOT NULL GROUP BY 1
),
facts AS (
    SELECT coalesce(a.airline_id, 0) AS airline_id,
           coalesce(o.id, 0) AS origin_airport_id, coalesce(t.id, 0) AS destination_airport_id,
           dense_rank() OVER (ORDER BY flight_date) AS date_id,
           coalesce(dep_delay, 0) AS dep_delay, coalesce(arr_delay, 0) AS arr_delay,
           cancelled != 0 AS cancelled, diverted != 0 AS diverted,
           coalesce(COLUMNS('(carrier|weather|nas|security|late_aircraft)_delay'), 0)
    FROM $all_flights f
    LEFT JOIN $airline_dimension a ON a.code = op_unique_carrier
    LEFT JOIN airports o ON o.source_airport_id = f.origin_airport_id
    LEFT JOIN airports t ON t.source_airport_id = f.dest_airport_id
    WHERE flight_date IS NOT NULL
)
SELECT row_number() OVER (ORDER BY date_id, facts) AS flight_id, * FROM facts
