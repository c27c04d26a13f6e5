WITH bad_rows AS (
    SELECT * FROM flights
    WHERE least(crs_dep_time, dep_time, crs_arr_time, arr_time) < 1
       OR greatest(crs_dep_time, dep_time, crs_arr_time, arr_time) > 2400
),
counts AS (
    SELECT 'missing' AS metric, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM flights)
    UNPIVOT (row_count FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'out_of_range', *
    FROM (SELECT count(nullif(COLUMNS('.*_time') BETWEEN 1 AND 2400, true)) FROM flights)
    UNPIVOT (row_count FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'out_of_range', 'any', count(*) FROM bad_rows
    UNION ALL
    SELECT 'consistent', 'all', count(*) - (SELECT count(*) FROM bad_rows) FROM flights
)
SELECT *, row_count / (SELECT nullif(count(*), 0) FROM flights) AS share FROM counts
