WITH placed AS (
    SELECT holiday_name, (flight_date - holiday_date)::INT AS day_offset, flight_date, total_delay
    FROM $dated_flights f
    LEFT JOIN (
        SELECT * FROM $federal_holidays
        WHERE NOT observed AND holiday_name IN ('New Year''s Day', 'Memorial Day',
            'Independence Day', 'Labor Day', 'Thanksgiving', 'Christmas Day')
    ) h ON flight_date BETWEEN holiday_date - 3 AND holiday_date + 3
)
SELECT holiday_name, day_offset, count(DISTINCT flight_date) AS days, count(*) AS flights,
       avg(total_delay) AS mean_total_delay,
       avg(total_delay) - (SELECT avg(total_delay) FROM placed WHERE holiday_name IS NULL)
           AS excess_delay
FROM placed
WHERE holiday_name IS NOT NULL
GROUP BY holiday_name, day_offset
