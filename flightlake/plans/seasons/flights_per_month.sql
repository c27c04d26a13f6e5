SELECT date_trunc('month', flight_date)::DATE AS year_month, count(*) AS flights
FROM $dated_flights
GROUP BY 1
