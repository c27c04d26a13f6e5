SELECT (row_number() OVER (ORDER BY count(*) DESC, origin))::INT AS position, origin,
       count(*) AS flights, count(*) / sum(count(*)) OVER () AS share
FROM $operated_flights
GROUP BY origin
QUALIFY position <= 10
