WITH monthly AS (
    SELECT origin, date_trunc('month', flight_date)::DATE AS year_month, count(*) AS n
    FROM $dated_flights GROUP BY ALL
),
grid AS (
    SELECT origin,
           unnest((SELECT generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH)
                   FROM monthly))::DATE AS year_month
    FROM (SELECT DISTINCT origin FROM monthly)
)
SELECT origin, year_month, coalesce(n, 0) AS flights,
       lag(coalesce(n, 0), 12) OVER (PARTITION BY origin ORDER BY year_month) AS prior_flights,
       coalesce(n, 0) / nullif(prior_flights, 0) AS growth_ratio
FROM grid LEFT JOIN monthly USING (origin, year_month)
