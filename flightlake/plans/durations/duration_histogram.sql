-- Edges are kept in hundredths of a minute, which makes them whole numbers.
WITH durations AS (SELECT elapsed_minutes AS minutes FROM $study_flights),
span AS (
    SELECT 100 * min(minutes) - if(min(minutes) = max(minutes), 50, 0) AS low,
           2 * greatest(max(minutes) - min(minutes), 1) AS width
    FROM durations HAVING count(minutes) > 0
),
bins AS (SELECT *, unnest(range(1, 51)) AS bin FROM span)
SELECT bin::INT AS bin, (low + (bin - 1) * width) / 100 AS lower_edge,
       (low + bin * width) / 100 AS upper_edge, count(minutes) AS flights
FROM bins
LEFT JOIN durations ON 100 * minutes >= low + (bin - 1) * width
                   AND 100 * minutes < low + bin * width + (bin = 50)::INT
GROUP BY bin, low, width
