WITH latest AS (
    SELECT *, source_airport_id::VARCHAR AS code
    FROM $airport_mentions
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_airport_id ORDER BY flight_date DESC, city_name, state_name) = 1
)
SELECT airport_id, s.code, coalesce(l.city_name, s.city_name) AS city_name,
       coalesce(l.state_name, s.state_name) AS state_name,
       if(l.code IS NOT NULL AND (l.city_name IS DISTINCT FROM s.city_name
                                  OR l.state_name IS DISTINCT FROM s.state_name),
          'updated', 'unchanged') AS action
FROM stored_airports s
LEFT JOIN latest l ON l.code = s.code
UNION ALL
SELECT row_number() OVER (ORDER BY source_airport_id)
       + (SELECT coalesce(max(airport_id), 0) FROM stored_airports),
       code, city_name, state_name, 'inserted'
FROM latest ANTI JOIN stored_airports USING (code)
