WITH filled AS (
    SELECT * FROM (SELECT count(COLUMNS(*)) FROM flights)
    UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))
),
layout AS (SELECT row_number() OVER () AS place, * FROM (DESCRIBE flights))
SELECT place::INT AS position, column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' ELSE 'string' END
           AS data_type,
       (SELECT count(*) FROM flights) AS row_count,
       (SELECT count(*) FROM flights) - non_null_count AS null_count, non_null_count
FROM layout JOIN filled USING (column_name)
