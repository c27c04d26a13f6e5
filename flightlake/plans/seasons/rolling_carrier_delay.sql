WITH daily AS (
    SELECT op_unique_carrier, flight_date, count(*) AS n, sum(total_delay) AS minutes
    FROM $dated_flights GROUP BY ALL
)
SELECT op_unique_carrier, flight_date, n AS flights, (sum(n) OVER recent)::BIGINT AS window_flights,
       sum(minutes) OVER recent / sum(n) OVER recent AS window_mean_total_delay
FROM daily
WINDOW recent AS (PARTITION BY op_unique_carrier ORDER BY flight_date
                  RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
