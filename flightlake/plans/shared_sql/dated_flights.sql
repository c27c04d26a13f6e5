-- Operated flights with a real date.
SELECT * FROM $operated_flights WHERE flight_date IS NOT NULL
