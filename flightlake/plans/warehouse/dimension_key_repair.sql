WITH airline AS (
    SELECT a.airline_id AS id, min(b.airline_id) AS kept
    FROM stored_airlines a JOIN stored_airlines b USING (code) GROUP BY 1
),
airport AS (
    SELECT a.airport_id AS id, min(b.airport_id) AS kept
    FROM stored_airports a JOIN stored_airports b USING (code) GROUP BY 1
),
calendar AS (
    SELECT a.date_id AS id, min(b.date_id) AS kept
    FROM stored_dates a JOIN stored_dates b USING (full_date) GROUP BY 1
)
SELECT flight_id, coalesce(a.kept, airline_id) AS airline_id,
       coalesce(o.kept, origin_airport_id) AS origin_airport_id,
       coalesce(t.kept, destination_airport_id) AS destination_airport_id,
       coalesce(d.kept, date_id) AS date_id,
       coalesce(a.kept != a.id OR o.kept != o.id OR t.kept != t.id OR d.kept != d.id, false)
           AS repointed
FROM stored_facts f
LEFT JOIN airline a ON a.id = f.airline_id
LEFT JOIN airport o ON o.id = f.origin_airport_id
LEFT JOIN airport t ON t.id = f.destination_airport_id
LEFT JOIN calendar d ON d.id = f.date_id
