WITH causes AS (
    SELECT year, op_unique_carrier, cause, count(*) FILTER (minutes > 0) AS affected_flights,
           coalesce(sum(minutes), 0)::BIGINT AS delay_minutes
    FROM flights UNPIVOT INCLUDE NULLS (minutes FOR cause IN (
        carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay))
    WHERE cancelled = 0
    GROUP BY ALL
)
SELECT *, delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY year, op_unique_carrier), 0)
          AS share
FROM causes
