-- The distinct operated flights of 2011 to 2021, with what follows from their analysis columns.
SELECT DISTINCT year, month, day_of_month, day_of_week, op_unique_carrier, origin, dest,
       dep_time, arr_time, dep_delay, arr_delay, cancelled, diverted, flight_date,
       dep_local, arr_local, dep_utc, arr_utc, elapsed_minutes, total_delay, delay_category,
       flight_date IN (SELECT holiday_date FROM $federal_holidays) AS is_holiday
FROM $clock_durations
WHERE year BETWEEN 2011 AND 2021
