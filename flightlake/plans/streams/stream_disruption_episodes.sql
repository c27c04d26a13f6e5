WITH disrupted AS (
    SELECT origin, cancelled, flight_date::TIMESTAMP + to_minutes(crs_dep_minute) AS moment
    FROM $all_flights
    WHERE (cancelled != 0 OR dep_delay > 60) AND moment IS NOT NULL
),
gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY origin ORDER BY moment) AS gap FROM disrupted
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 180 MINUTES)
              OVER (PARTITION BY origin ORDER BY moment) AS episode
    FROM gaps
)
SELECT origin, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS flights,
       count(*) FILTER (cancelled != 0) AS cancelled_flights
FROM numbered
GROUP BY origin, episode
