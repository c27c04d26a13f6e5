WITH boxes AS (
    SELECT op_unique_carrier, quantile_cont(total_delay, 0.25) AS q1,
           quantile_cont(total_delay, 0.5) AS median, quantile_cont(total_delay, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM $operated_flights GROUP BY op_unique_carrier
)
SELECT op_unique_carrier, count(*) AS flights, q1, median, q3,
       min(total_delay::INT) FILTER (total_delay >= low) AS low_whisker,
       max(total_delay::INT) FILTER (total_delay <= high) AS high_whisker,
       count(*) FILTER (total_delay NOT BETWEEN low AND high) AS outliers
FROM $operated_flights f JOIN boxes USING (op_unique_carrier)
GROUP BY ALL
