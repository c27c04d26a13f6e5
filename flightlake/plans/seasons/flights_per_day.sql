SELECT flight_date, count(*) AS flights FROM $dated_flights GROUP BY flight_date
