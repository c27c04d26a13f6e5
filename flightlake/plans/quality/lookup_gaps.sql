SELECT lookup, code, count(*) AS flights, count(*) / (SELECT count(*) FROM flights) AS share
FROM (
    SELECT 'airlines' AS lookup, op_unique_carrier AS code FROM flights
    WHERE op_unique_carrier NOT IN (SELECT code FROM $airline_dimension)
    UNION ALL
    SELECT 'airport_zones', code
    FROM (SELECT unnest(list_distinct([origin, dest])) AS code FROM flights)
    WHERE code NOT IN (SELECT iata FROM airport_zones)
)
GROUP BY lookup, code
