SELECT flight_id, full_date, airline_code, airline_name, origin_city, origin_state,
       destination_city, destination_state, cancelled, diverted, total_delay, delay_category
FROM $wide_facts
