SELECT op_unique_carrier,
       count(*) FILTER (total_delay <= 0) AS a_tiempo,
       count(*) FILTER (total_delay BETWEEN 1 AND 15) AS leve,
       count(*) FILTER (total_delay BETWEEN 16 AND 60) AS moderado,
       count(*) FILTER (total_delay BETWEEN 61 AND 180) AS fuerte,
       count(*) FILTER (total_delay > 180) AS critico
FROM $operated_flights
GROUP BY op_unique_carrier
