WITH known AS (SELECT iata FROM airport_zones JOIN pg_timezone_names() ON name = zone_name)
SELECT year, count(*) AS flights,
       count(*) FILTER (o.iata IS NULL OR d.iata IS NULL) AS flights_without_zone,
       flights_without_zone / flights AS share_without_zone
FROM $dated_flights
LEFT JOIN known o ON o.iata = origin
LEFT JOIN known d ON d.iata = dest
GROUP BY year
