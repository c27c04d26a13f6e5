WITH lines AS (
    SELECT *, delivered_at = max(delivered_at) OVER (PARTITION BY file_name) AS is_latest
    FROM $parsed_lines
)
SELECT file_name, max(delivered_at) AS delivered_at, count(DISTINCT delivered_at) AS deliveries,
       count(*) FILTER (verdict = 'accepted' AND is_latest) AS flights,
       coalesce(sum(numbers[23]) FILTER (verdict = 'accepted' AND is_latest), 0)::BIGINT
           AS arr_delay_sum,
       count(*) FILTER (verdict = 'accepted' AND NOT is_latest) AS replaced_flights
FROM lines
GROUP BY file_name
