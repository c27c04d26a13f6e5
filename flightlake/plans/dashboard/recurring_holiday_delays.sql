WITH facts AS (
    SELECT f.*, coalesce(holiday_id, 0) AS holiday_id
    FROM $wide_facts f
    LEFT JOIN $recurring_holidays h ON month_day = strftime(full_date, '%m-%d')
    WHERE full_date IS NOT NULL
)
SELECT holiday_id, description, count(DISTINCT full_date) AS days, count(flight_id) AS facts,
       count(*) FILTER (cancelled) AS cancelled_facts,
       avg(total_delay) FILTER (cancelled IS NOT TRUE) AS mean_total_delay
FROM (SELECT holiday_id, description FROM $recurring_holidays UNION ALL SELECT 0, NULL) labels
LEFT JOIN facts USING (holiday_id)
GROUP BY holiday_id, description
