WITH dates AS (
    SELECT count(*) AS tuples
    FROM (SELECT DISTINCT year, month, day_of_month, day_of_week FROM flights)
    GROUP BY year, month, day_of_month
),
airports AS (
    SELECT count(*) AS tuples
    FROM (SELECT DISTINCT source_airport_id, city_name, state_name FROM $airport_mentions)
    GROUP BY source_airport_id
)
SELECT 'date' AS dimension, coalesce(sum(tuples), 0)::BIGINT AS distinct_tuples,
       count(*) AS distinct_keys, count(*) FILTER (tuples > 1) AS conflicting_keys
FROM dates
UNION ALL
SELECT 'airport', coalesce(sum(tuples), 0)::BIGINT, count(*), count(*) FILTER (tuples > 1)
FROM airports
