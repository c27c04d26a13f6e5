-- Every flight with its date, total delay and clocks in minutes, each null if it is not valid.
SELECT *,
       CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day_of_month)) END
           AS flight_date,
       coalesce(dep_delay, 0)::BIGINT + coalesce(arr_delay, 0) AS total_delay,
       CASE WHEN COLUMNS('(.*)_time') BETWEEN 0 AND 2459 AND COLUMNS('(.*)_time') % 100 < 60
            THEN COLUMNS('(.*)_time') // 100 % 24 * 60 + COLUMNS('(.*)_time') % 100
       END AS "\1_minute"
FROM flights
