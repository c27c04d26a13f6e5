-- Every delivered line with its fields as text, its fields as numbers and its verdict.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%',
                                replace(regexp_replace(field[2:], '"\z', ''), '""', '"'),
                                field), '')
    ) AS fields
    FROM flight_lines
),
typed AS (
    SELECT *, list_transform(fields, lambda field, place: CASE
        WHEN NOT regexp_full_match(field, '-?[0-9]+(\.0+)?') THEN NULL
        WHEN place IN (6, 7, 12, 13) THEN try_cast(split_part(field, '.', 1) AS BIGINT)
        ELSE try_cast(split_part(field, '.', 1) AS INT)
    END) AS numbers
    FROM split
)
SELECT *, CASE
    WHEN line_text = '' OR fields[1] = 'YEAR' THEN 'skipped'
    WHEN len(fields) != 31 THEN 'wrong_field_count'
    WHEN len(list_filter(fields, lambda field, place:
        place NOT IN (5, 8, 9, 10, 11, 14, 15, 16, 17, 25)
        AND field IS NOT NULL AND numbers[place] IS NULL)) > 0 THEN 'bad_number'
    ELSE 'accepted'
END AS verdict
FROM typed
