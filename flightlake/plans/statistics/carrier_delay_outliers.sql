WITH boxes AS (
    SELECT op_unique_carrier, quantile_cont(total_delay, 0.25) AS q1,
           quantile_cont(total_delay, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM $operated_flights GROUP BY op_unique_carrier
)
SELECT op_unique_carrier, year, month, day_of_month, origin, dest, total_delay::INT AS total_delay,
       if(total_delay < low, 'low', 'high') AS side, if(total_delay < low, low, high) AS fence
FROM $operated_flights f JOIN boxes USING (op_unique_carrier)
WHERE total_delay NOT BETWEEN low AND high
