WITH durations AS (SELECT origin, elapsed_minutes::INT AS minutes FROM $study_flights),
boxes AS (
    SELECT origin, quantile_cont(minutes, 0.25) AS q1,
           quantile_cont(minutes, 0.5) AS median, quantile_cont(minutes, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM durations GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 10
)
SELECT origin, count(*) AS flights, q1, median, q3,
       min(minutes) FILTER (minutes >= low) AS low_whisker,
       max(minutes) FILTER (minutes <= high) AS high_whisker,
       count(*) FILTER (minutes NOT BETWEEN low AND high) AS outliers
FROM durations JOIN boxes USING (origin)
WHERE minutes IS NOT NULL
GROUP BY ALL
