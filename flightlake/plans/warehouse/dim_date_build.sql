SELECT row_number() OVER (ORDER BY flight_date) AS date_id, year, month, day_of_month,
       isodow(flight_date)::INT AS day_of_week, flight_date AS full_date
FROM (SELECT DISTINCT year, month, day_of_month, flight_date FROM $all_flights)
WHERE flight_date IS NOT NULL
