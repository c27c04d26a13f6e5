SELECT DISTINCT flight_date, week(flight_date)::INT AS iso_week,
       strftime(flight_date, '%U')::INT + if(isodow(date_trunc('year', flight_date)) = 7, 0, 1)
           AS sunday_week,
       quarter(flight_date)::INT AS quarter, dayofyear(flight_date)::INT AS day_of_year,
       dayname(flight_date) AS day_name, monthname(flight_date) AS month_name,
       date_trunc('month', flight_date)::DATE AS year_month
FROM $all_flights
WHERE flight_date IS NOT NULL
