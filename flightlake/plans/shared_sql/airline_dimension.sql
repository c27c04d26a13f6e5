-- One numbered row per tidy airline code.
WITH stripped AS (
    SELECT regexp_replace(COLUMNS(*), '\A[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+\z', '', 'g')
    FROM airlines
),
cut AS (SELECT left(code, 10) AS code, left(description, 100) AS description FROM stripped)
SELECT row_number() OVER (ORDER BY code) AS airline_id, code,
       min(nullif(description, '')) AS description
FROM cut
WHERE code != ''
GROUP BY code
