SELECT origin, year, len(delays) AS flights,
       delays[ceil(len(delays) * 0.5)::INT] AS p50,
       delays[ceil(len(delays) * 0.9)::INT] AS p90,
       delays[ceil(len(delays) * 0.99)::INT] AS p99
FROM (SELECT origin, year, list_sort(list(total_delay::INT)) AS delays
      FROM $operated_flights GROUP BY ALL)
