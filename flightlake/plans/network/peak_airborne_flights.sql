-- The count can only peak at a departure or at midnight, so those moments are counted directly.
WITH aloft AS (SELECT dep_utc, arr_utc FROM $timed_flights WHERE arr_utc > dep_utc),
moments AS (
    SELECT DISTINCT unnest([dep_utc, (dep_utc::DATE + 1)::TIMESTAMP, arr_utc::DATE::TIMESTAMP])
        AS moment
    FROM aloft
)
SELECT moment::DATE AS utc_date, count(*) AS peak_flights, moment AS peak_at
FROM moments JOIN aloft ON dep_utc <= moment AND moment < arr_utc
GROUP BY moment
QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY count(*) DESC, moment) = 1
