WITH leaving AS (
    SELECT origin AS airport, count(*) AS departures,
           count(*) FILTER (cancelled != 0) / count(*) AS cancelled_share,
           count(dep_delay) FILTER (cancelled = 0) AS timed,
           count(*) FILTER (cancelled = 0 AND dep_delay > 15) / nullif(timed, 0) AS late
    FROM flights GROUP BY origin
),
arriving AS (
    SELECT dest AS airport, count(*) AS arrivals,
           avg((arr_delay > 15)::INT) FILTER (cancelled = 0) AS late
    FROM flights GROUP BY dest
)
SELECT airport, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       cancelled_share, l.late AS late_departure_share, a.late AS late_arrival_share,
       CASE WHEN timed >= 30
            THEN (SELECT 1 + count(*) FROM leaving o WHERE o.timed >= 30 AND o.late > l.late)::INT
       END AS problem_rank
FROM leaving l FULL JOIN arriving a USING (airport)
