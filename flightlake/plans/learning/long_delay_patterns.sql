SELECT array_to_string(conditions, '&') AS pattern, flights, long_flights,
       long_flights / flights / (all_long / all_flights) AS lift
FROM $timetable_patterns
WHERE flights >= 30 AND flights * 1000 >= all_flights AND all_long > 0
  AND 2 * long_flights * all_flights >= 3 * flights * all_long
