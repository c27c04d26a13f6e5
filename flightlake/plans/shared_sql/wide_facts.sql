-- The stored facts with their dimensions' values.
SELECT f.*, d.full_date, a.code AS airline_code, a.description AS airline_name,
       o.city_name AS origin_city, o.state_name AS origin_state,
       t.city_name AS destination_city, t.state_name AS destination_state,
       coalesce(dep_delay, 0) + coalesce(arr_delay, 0) AS total_delay, c.label AS delay_category
FROM stored_facts f
JOIN $categories c ON coalesce(dep_delay, 0) + coalesce(arr_delay, 0) BETWEEN c.low AND c.high
LEFT JOIN stored_dates d ON d.date_id = f.date_id
LEFT JOIN stored_airlines a ON a.airline_id = f.airline_id
LEFT JOIN stored_airports o ON o.airport_id = f.origin_airport_id
LEFT JOIN stored_airports t ON t.airport_id = f.destination_airport_id
