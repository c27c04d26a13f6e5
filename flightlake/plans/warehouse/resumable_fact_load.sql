SELECT year, month, count(*) AS facts, count(*) AS distinct_flight_ids,
       count(*) FILTER (cancelled != 0) AS cancelled_facts,
       count(*) FILTER (code IS NULL) AS unknown_airline_facts,
       coalesce(sum(dep_delay), 0)::BIGINT AS dep_delay_sum,
       coalesce(sum(arr_delay), 0)::BIGINT AS arr_delay_sum
FROM $all_flights f
LEFT JOIN $airline_dimension a ON code = op_unique_carrier
WHERE flight_date IS NOT NULL
GROUP BY year, month
