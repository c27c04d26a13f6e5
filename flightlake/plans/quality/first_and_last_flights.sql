WITH ordered AS (
    SELECT row_number() OVER (
               ORDER BY year, month, day_of_month, dep_time, op_unique_carrier, origin, dest,
                        arr_time, dep_delay, arr_delay, cancelled, diverted, day_of_week) AS place,
           greatest(count(*) OVER () - 10, 0) AS before_tail,
           year, month, day_of_month, day_of_week, op_unique_carrier, origin, dest,
           dep_time, arr_time, dep_delay, arr_delay, cancelled, diverted
    FROM flights
)
SELECT 'head' AS side, place::INT AS position, * EXCLUDE (place, before_tail)
FROM ordered WHERE place <= 10
UNION ALL
SELECT 'tail', (place - before_tail)::INT, * EXCLUDE (place, before_tail)
FROM ordered WHERE place > before_tail
