WITH arrived AS (SELECT * FROM $all_flights WHERE flight_date IS NOT NULL),
airline_ids AS (
    SELECT code, min(airline_id) AS id FROM stored_airlines GROUP BY code
    UNION ALL
    SELECT code, row_number() OVER (ORDER BY code)
                 + (SELECT coalesce(max(airline_id), 0) FROM stored_airlines)
    FROM (SELECT op_unique_carrier AS code FROM arrived EXCEPT SELECT code FROM stored_airlines)
),
airport_ids AS (
    SELECT code, min(airport_id) AS id FROM stored_airports GROUP BY code
    UNION ALL
    SELECT code, row_number() OVER (ORDER BY try_cast(code AS BIGINT))
                 + (SELECT coalesce(max(airport_id), 0) FROM stored_airports)
    FROM (SELECT unnest([origin_airport_id, dest_airport_id])::VARCHAR AS code FROM arrived
          EXCEPT SELECT code FROM stored_airports)
    WHERE code IS NOT NULL
),
date_ids AS (
    SELECT full_date, min(date_id) AS id FROM stored_dates GROUP BY full_date
    UNION ALL
    SELECT flight_date, row_number() OVER (ORDER BY flight_date)
                        + (SELECT coalesce(max(date_id), 0) FROM stored_dates)
    FROM (SELECT flight_date FROM arrived EXCEPT SELECT full_date FROM stored_dates)
),
facts AS (
    SELECT a.id AS airline_id, coalesce(o.id, 0) AS origin_airport_id,
           coalesce(t.id, 0) AS destination_airport_id, d.id AS date_id,
           coalesce(dep_delay, 0) AS dep_delay, coalesce(arr_delay, 0) AS arr_delay
    FROM arrived f
    JOIN airline_ids a ON a.code = op_unique_carrier
    JOIN date_ids d ON d.full_date = flight_date
    LEFT JOIN airport_ids o ON o.code = f.origin_airport_id::VARCHAR
    LEFT JOIN airport_ids t ON t.code = f.dest_airport_id::VARCHAR
)
SELECT flight_id, airline_id, origin_airport_id, destination_airport_id, date_id,
       dep_delay, arr_delay, false AS is_new
FROM stored_facts
UNION ALL
SELECT row_number() OVER (ORDER BY date_id, facts)
       + (SELECT coalesce(max(flight_id), 0) FROM stored_facts), *, true
FROM facts
