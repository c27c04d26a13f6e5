WITH labelled AS (
    SELECT total_delay, op_unique_carrier AS carrier, origin, monthname(flight_date) AS month,
           dayname(flight_date) AS weekday, year::VARCHAR AS year,
           strftime(flight_date, '%Y-%m') AS year_month, delay_category AS category,
           if(is_holiday, 'Festivo', 'No festivo') AS holiday
    FROM $study_flights
)
SELECT report, label, count(*) AS flights, avg(total_delay) AS mean_total_delay
FROM labelled UNPIVOT (label FOR report IN (COLUMNS(* EXCLUDE (total_delay))))
GROUP BY report, label
QUALIFY report != 'origin'
     OR row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, label) <= 10
