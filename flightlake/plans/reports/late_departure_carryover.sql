WITH graded AS (
    SELECT d.label AS departure_category, a.label AS arrival_category, count(*) AS n
    FROM flights
    JOIN $categories d ON dep_delay BETWEEN d.low AND d.high
    JOIN $categories a ON arr_delay BETWEEN a.low AND a.high
    WHERE cancelled = 0
    GROUP BY ALL
),
pairs AS (
    SELECT label AS departure_category,
           unnest((SELECT list(label) FROM $categories)) AS arrival_category
    FROM $categories
)
SELECT departure_category, arrival_category, coalesce(n, 0) AS flights,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY departure_category) AS share
FROM pairs LEFT JOIN graded USING (departure_category, arrival_category)
