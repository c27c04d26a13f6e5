WITH routes AS (
    SELECT op_unique_carrier, origin, dest, count(*) AS flights, sum(total_delay) AS minutes
    FROM $operated_flights GROUP BY ALL
)
SELECT op_unique_carrier,
       (row_number() OVER (PARTITION BY op_unique_carrier
                           ORDER BY minutes / flights DESC, origin, dest))::INT AS position,
       origin, dest, flights, minutes / flights AS mean_total_delay,
       (SELECT sum(o.minutes) / sum(o.flights) FROM routes o
        WHERE o.origin = r.origin AND o.dest = r.dest
          AND o.op_unique_carrier != r.op_unique_carrier) AS rival_mean_total_delay
FROM routes r
WHERE flights >= 10
QUALIFY position <= 5
