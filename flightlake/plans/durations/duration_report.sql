WITH labelled AS (
    SELECT elapsed_minutes, op_unique_carrier AS carrier, origin, monthname(flight_date) AS month,
           dayname(flight_date) AS weekday, year::VARCHAR AS year,
           strftime(flight_date, '%Y-%m') AS year_month, coalesce(label, 'Crítico') AS category,
           if(is_holiday, 'Festivo', 'No festivo') AS holiday
    FROM $study_flights f
    LEFT JOIN $categories c ON elapsed_minutes BETWEEN low AND high
)
SELECT report, label, count(*) AS flights, avg(elapsed_minutes) AS mean_elapsed_minutes
FROM labelled UNPIVOT (label FOR report IN (COLUMNS(* EXCLUDE (elapsed_minutes))))
GROUP BY report, label
QUALIFY report != 'origin'
     OR row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, label) <= 10
