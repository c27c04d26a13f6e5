SELECT (3 - grouping(year) - grouping(quarter) - grouping(airline_code))::INT AS depth,
       year, quarter, airline_code, count(*) AS facts,
       count(*) FILTER (cancelled) AS cancelled_facts, count(*) FILTER (diverted) AS diverted_facts,
       avg(total_delay) FILTER (cancelled IS NOT TRUE) AS mean_total_delay
FROM (SELECT *, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter FROM $wide_facts)
GROUP BY ROLLUP (year, quarter, airline_code)
HAVING count(*) > 0
