SELECT column_name, missing_id, count(*) AS facts, min(flight_id) AS first_flight_id
FROM (
    SELECT 'airline_id' AS column_name, airline_id AS missing_id, flight_id
    FROM stored_facts ANTI JOIN stored_airlines USING (airline_id)
    UNION ALL
    SELECT 'origin_airport_id', origin_airport_id, flight_id
    FROM stored_facts ANTI JOIN stored_airports ON airport_id = origin_airport_id
    UNION ALL
    SELECT 'destination_airport_id', destination_airport_id, flight_id
    FROM stored_facts ANTI JOIN stored_airports ON airport_id = destination_airport_id
    UNION ALL
    SELECT 'date_id', date_id, flight_id FROM stored_facts ANTI JOIN stored_dates USING (date_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
