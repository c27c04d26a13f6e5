WITH counts AS (
    SELECT 'stored_facts' AS table_name, * FROM (
        SELECT count(flight_id) - count(DISTINCT flight_id) AS "unique flight_id",
               count(*) - count(COLUMNS('.*_id')) AS "not_null \0"
        FROM stored_facts
    ) UNPIVOT (violations FOR checked IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_airlines', * FROM (
        SELECT count(airline_id) - count(DISTINCT airline_id) AS "unique airline_id",
               count(code) - count(DISTINCT code) AS "unique code",
               count(*) - count(airline_id) AS "not_null airline_id",
               count(*) FILTER (length(code) > 10) AS "length code",
               count(*) FILTER (length(description) > 200) AS "length description"
        FROM stored_airlines
    ) UNPIVOT (violations FOR checked IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_airports', * FROM (
        SELECT count(airport_id) - count(DISTINCT airport_id) AS "unique airport_id",
               count(code) - count(DISTINCT code) AS "unique code",
               count(*) - count(airport_id) AS "not_null airport_id",
               count(*) - count(code) AS "not_null code",
               count(*) FILTER (length(code) > 10) AS "length code",
               count(*) FILTER (length(city_name) > 100) AS "length city_name",
               count(*) FILTER (length(state_name) > 100) AS "length state_name"
        FROM stored_airports
    ) UNPIVOT (violations FOR checked IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_dates', * FROM (
        SELECT count(date_id) - count(DISTINCT date_id) AS "unique date_id",
               count(full_date) - count(DISTINCT full_date) AS "unique full_date",
               count(*) - count(COLUMNS('.+')) AS "not_null \0"
        FROM stored_dates
    ) UNPIVOT (violations FOR checked IN (COLUMNS(*)))
)
SELECT table_name, split_part(checked, ' ', 2) AS column_name,
       split_part(checked, ' ', 1) AS rule, violations
FROM counts
