WITH daily AS (
    SELECT week(flight_date)::INT AS week, quarter(flight_date)::INT AS quarter, count(*) AS n,
           sum(total_delay) AS minutes,
           count(*) / avg(count(*)) OVER (PARTITION BY year(flight_date)) AS day_index
    FROM $dated_flights
    GROUP BY flight_date
)
SELECT period_type, period_no, count(*) AS days, sum(n)::BIGINT AS flights,
       avg(day_index) AS traffic_index, sum(minutes) / sum(n) AS mean_total_delay
FROM daily UNPIVOT (period_no FOR period_type IN (week, quarter))
GROUP BY ALL
