-- The descriptive statistics of each numeric analysis column of the operated flights.
WITH cells AS (
    SELECT column_name, cell::DOUBLE AS cell
    FROM (SELECT * FROM flights WHERE cancelled = 0)
    UNPIVOT (cell FOR column_name IN (year, month, day_of_month, day_of_week, dep_time, arr_time,
                                      dep_delay, arr_delay, cancelled, diverted))
)
SELECT column_name, count(cell) AS value_count, avg(cell) AS mean, stddev_samp(cell) AS std_dev,
       min(cell) AS min_value, quantile_cont(cell, 0.25) AS q1, quantile_cont(cell, 0.5) AS median,
       quantile_cont(cell, 0.75) AS q3, max(cell) AS max_value
FROM unnest(['year', 'month', 'day_of_month', 'day_of_week', 'dep_time', 'arr_time',
             'dep_delay', 'arr_delay', 'cancelled', 'diverted']) AS names(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
