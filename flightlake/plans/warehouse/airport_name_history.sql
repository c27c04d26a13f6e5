WITH daily AS (
    SELECT source_airport_id, flight_date, min(city_name) AS city_name
    FROM $airport_mentions
    WHERE source_airport_id IS NOT NULL AND city_name IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM daily
    QUALIFY city_name IS DISTINCT FROM
            lag(city_name) OVER (PARTITION BY source_airport_id ORDER BY flight_date)
)
SELECT source_airport_id, (row_number() OVER timeline)::INT AS version, city_name,
       flight_date AS valid_from, lead(flight_date) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY source_airport_id ORDER BY flight_date)
