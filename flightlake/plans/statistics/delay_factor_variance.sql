WITH labelled AS (
    SELECT total_delay, op_unique_carrier AS carrier, origin, dest, year::VARCHAR AS year,
           month::VARCHAR AS month, dayname(flight_date) AS weekday
    FROM $dated_flights
),
deviations AS (
    SELECT factor, level, total_delay, avg(total_delay) OVER (PARTITION BY factor) AS overall,
           avg(total_delay) OVER (PARTITION BY factor, level) AS own
    FROM labelled UNPIVOT (level FOR factor IN (COLUMNS(* EXCLUDE (total_delay))))
),
squares AS (
    SELECT factor, count(DISTINCT level) AS levels, count(level) AS n,
           sum(pow(own - overall, 2)) AS across, sum(pow(total_delay - own, 2)) AS within,
           sum(pow(total_delay - overall, 2)) AS total
    FROM unnest(['carrier', 'origin', 'dest', 'year', 'month', 'weekday']) AS factors(factor)
    LEFT JOIN deviations USING (factor)
    GROUP BY factor
)
SELECT factor, levels, across / nullif(total, 0) AS explained_share,
       across / nullif(levels - 1, 0) / nullif(within / nullif(n - levels, 0), 0) AS f_statistic
FROM squares
