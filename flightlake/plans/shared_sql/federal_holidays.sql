-- US federal holidays and observed days, from the year before the flights to the year after.
WITH years AS (
    SELECT unnest(generate_series(min(year) - 1, max(year) + 1)) AS y
    FROM flights WHERE year BETWEEN 1 AND 9999
),
days AS (SELECT DISTINCT make_date(y, 1, 1) + unnest(range(366))::INT AS d FROM years),
named AS (
    SELECT d, CASE
        WHEN month(d) = 1 AND day(d) = 1 THEN 'New Year''s Day'
        WHEN month(d) = 1 AND isodow(d) = 1 AND ceil(day(d) / 7) = 3
            THEN 'Martin Luther King Jr. Day'
        WHEN month(d) = 2 AND isodow(d) = 1 AND ceil(day(d) / 7) = 3 THEN 'Washington''s Birthday'
        WHEN month(d) = 5 AND isodow(d) = 1 AND month(d + 7) = 6 THEN 'Memorial Day'
        WHEN month(d) = 6 AND day(d) = 19 AND year(d) >= 2021 THEN 'Juneteenth'
        WHEN month(d) = 7 AND day(d) = 4 THEN 'Independence Day'
        WHEN month(d) = 9 AND isodow(d) = 1 AND ceil(day(d) / 7) = 1 THEN 'Labor Day'
        WHEN month(d) = 10 AND isodow(d) = 1 AND ceil(day(d) / 7) = 2 THEN 'Columbus Day'
        WHEN month(d) = 11 AND day(d) = 11 THEN 'Veterans Day'
        WHEN month(d) = 11 AND isodow(d) = 4 AND ceil(day(d) / 7) = 4 THEN 'Thanksgiving'
        WHEN month(d) = 12 AND day(d) = 25 THEN 'Christmas Day'
    END AS holiday_name
    FROM days
)
SELECT d AS holiday_date, holiday_name, false AS observed FROM named WHERE holiday_name IS NOT NULL
UNION ALL
SELECT d + if(isodow(d) = 6, -1, 1), holiday_name, true
FROM named WHERE holiday_name IS NOT NULL AND isodow(d) >= 6
