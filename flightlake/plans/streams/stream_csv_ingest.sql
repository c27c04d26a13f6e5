SELECT numbers[1]::INT AS year, numbers[2]::INT AS month, count(*) AS flights,
       count(*) FILTER (numbers[24] != 0) AS cancelled_flights,
       coalesce(sum(numbers[23]), 0)::BIGINT AS arr_delay_sum,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM $parsed_lines
WHERE verdict = 'accepted'
GROUP BY 1, 2
