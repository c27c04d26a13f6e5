SELECT *
FROM (
    SELECT * FROM (SELECT * REPLACE (value_count::DOUBLE AS value_count) FROM $numeric_summary)
    UNPIVOT INCLUDE NULLS (figure FOR statistic IN (COLUMNS(* EXCLUDE (column_name))))
)
PIVOT (max(figure) FOR column_name IN ('year', 'month', 'day_of_month', 'day_of_week', 'dep_time',
    'arr_time', 'dep_delay', 'arr_delay', 'cancelled', 'diverted'))
