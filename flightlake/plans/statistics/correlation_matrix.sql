WITH variables AS (
    SELECT * FROM unnest([
        'year', 'month', 'day_of_month', 'day_of_week', 'dep_time', 'arr_time', 'dep_delay',
        'arr_delay', 'cancelled', 'diverted', 'iso_week', 'quarter', 'day_of_year', 'is_holiday',
        'wall_clock_minutes', 'elapsed_minutes']) WITH ORDINALITY AS variable(name, place)
),
measured AS (
    SELECT [year, month, day_of_month, day_of_week, dep_time, arr_time, dep_delay, arr_delay,
            cancelled, diverted, week(flight_date), quarter(flight_date), dayofyear(flight_date),
            (holiday_date IS NOT NULL)::INT, (arr_minute - dep_minute + 1440) % 1440,
            date_sub('minute', dep_utc, clock_arr_utc)]::DOUBLE[] AS cells,
           unnest(range(256)) AS pair
    FROM $timed_flights f LEFT JOIN $federal_holidays h ON holiday_date = flight_date
),
coefficients AS (
    SELECT pair, count(*) AS n,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT pair, cells[pair // 16 + 1] AS x, cells[pair % 16 + 1] AS y FROM measured)
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY pair
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(n, 0) AS pair_count, correlation
FROM range(256) AS pairs(pair)
LEFT JOIN coefficients USING (pair)
JOIN variables a ON a.place = pair // 16 + 1
JOIN variables b ON b.place = pair % 16 + 1
