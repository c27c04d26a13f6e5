WITH RECURSIVE trimmed(origin, flights, rounds, kept) AS (
    SELECT origin, count(*), 0, list(total_delay) FROM $operated_flights GROUP BY origin
    UNION ALL
    SELECT origin, flights, rounds + 1, inside
    FROM (
        SELECT *, list_filter(kept, lambda x: x BETWEEN q1 - 1.5 * (q3 - q1)
                                                    AND q3 + 1.5 * (q3 - q1)) AS inside
        FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                        list_aggregate(kept, 'quantile_cont', 0.75) AS q3 FROM trimmed)
    )
    WHERE len(inside) < len(kept)
)
SELECT origin, flights, rounds, len(kept) AS kept_flights, list_min(kept)::INT AS min_total_delay,
       list_max(kept)::INT AS max_total_delay, list_avg(kept) AS mean_total_delay
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY origin)
