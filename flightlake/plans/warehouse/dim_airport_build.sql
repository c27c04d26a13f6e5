SELECT row_number() OVER (ORDER BY source_airport_id) AS airport_id,
       source_airport_id::VARCHAR AS code, city_name, state_name
FROM (
    SELECT * FROM $airport_mentions
    WHERE source_airport_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_airport_id ORDER BY city_name NULLS LAST, state_name NULLS LAST) = 1
)
