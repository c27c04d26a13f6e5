-- Edges are kept in hundredths of a minute, which makes them whole numbers.
WITH span AS (
    SELECT 100 * min(total_delay) - if(min(total_delay) = max(total_delay), 50, 0) AS low,
           2 * greatest(max(total_delay) - min(total_delay), 1) AS width
    FROM $operated_flights HAVING count(*) > 0
),
bins AS (SELECT *, unnest(range(1, 51)) AS bin FROM span)
SELECT bin::INT AS bin, (low + (bin - 1) * width) / 100 AS lower_edge,
       (low + bin * width) / 100 AS upper_edge, count(total_delay) AS flights
FROM bins
LEFT JOIN $operated_flights f ON 100 * total_delay >= low + (bin - 1) * width
                             AND 100 * total_delay < low + bin * width + (bin = 50)::INT
GROUP BY bin, low, width
