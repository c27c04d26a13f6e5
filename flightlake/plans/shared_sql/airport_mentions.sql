-- Both airports of every flight.
SELECT flight_date,
       unnest([origin_airport_id, dest_airport_id]) AS source_airport_id,
       string_split(unnest([origin_city_name, dest_city_name]), ',')[1] AS city_name,
       unnest([origin_state_nm, dest_state_nm]) AS state_name
FROM $all_flights
