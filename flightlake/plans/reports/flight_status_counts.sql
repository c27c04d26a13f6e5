SELECT year, op_unique_carrier,
       CASE WHEN cancelled != 0 THEN 1 WHEN diverted != 0 THEN 2 ELSE 0 END AS status,
       count(*) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY year, op_unique_carrier) AS share
FROM flights
GROUP BY 1, 2, 3
