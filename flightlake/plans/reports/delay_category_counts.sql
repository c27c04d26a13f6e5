SELECT position, label AS delay_category, count(total_delay) AS flights
FROM $categories c
LEFT JOIN $operated_flights f ON f.delay_category = label
GROUP BY position, label
