SELECT holiday_date IS NOT NULL AS is_holiday, count(DISTINCT flight_date) AS days,
       count(*) AS flights, avg(total_delay) AS mean_total_delay,
       stddev_samp(total_delay) AS std_total_delay
FROM $dated_flights f
LEFT JOIN $federal_holidays h ON holiday_date = flight_date
GROUP BY 1
