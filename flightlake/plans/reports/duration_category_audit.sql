SELECT coalesce(label, 'Crítico') AS duration_category, delay_category, count(*) AS flights,
       count(*) - count(elapsed_minutes) AS missing_duration
FROM $clock_durations f
LEFT JOIN $categories c ON elapsed_minutes BETWEEN low AND high
GROUP BY ALL
