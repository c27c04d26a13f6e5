-- Flights that were not cancelled, with the category of their total delay.
SELECT f.*, c.label AS delay_category
FROM $all_flights f
JOIN $categories c ON f.total_delay BETWEEN c.low AND c.high
WHERE cancelled = 0
