WITH scheduled AS (
    SELECT *, count(*) OVER (PARTITION BY year, month) AS scheduled_flights
    FROM $all_flights WHERE flight_date IS NOT NULL
)
SELECT date_trunc('month', flight_date)::DATE AS year_month,
       coalesce(cancellation_code, 'unknown') AS reason, count(*) AS cancelled_flights,
       scheduled_flights, count(*) / scheduled_flights AS share
FROM scheduled
WHERE cancelled != 0
GROUP BY 1, 2, scheduled_flights
