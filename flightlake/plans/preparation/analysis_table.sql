SELECT * EXCLUDE (is_holiday) REPLACE (coalesce(arr_time, 0) AS arr_time,
                                       coalesce(arr_delay, 0) AS arr_delay,
                                       total_delay::INT AS total_delay),
       week(flight_date)::INT AS iso_week, quarter(flight_date)::INT AS quarter,
       dayofyear(flight_date)::INT AS day_of_year,
       dayname(flight_date) AS day_name, monthname(flight_date) AS month_name, is_holiday
FROM $study_flights
