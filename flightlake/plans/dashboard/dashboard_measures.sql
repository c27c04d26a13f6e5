WITH tiles AS (
    SELECT *,
           unnest(['overall', 'year', 'month', 'airline', 'origin_state', 'delay_category'])
               AS tile,
           unnest([NULL, year(full_date)::VARCHAR, month(full_date)::VARCHAR, airline_code,
                   origin_state, if(cancelled, NULL, delay_category)]) AS label
    FROM $wide_facts
)
SELECT tile, label, count(*) AS facts,
       count(*) FILTER (cancelled) / count(*) AS cancelled_share,
       count(*) FILTER (diverted) / count(*) AS diverted_share,
       avg((arr_delay <= 15)::INT) FILTER (cancelled IS NOT TRUE AND diverted IS NOT TRUE)
           AS punctual_arrival_share,
       avg(total_delay) FILTER (cancelled IS NOT TRUE) AS mean_total_delay,
       coalesce(sum(COLUMNS('(carrier|weather|nas|security|late_aircraft)_delay')), 0)::BIGINT
           AS "\0_minutes"
FROM tiles
GROUP BY tile, label
