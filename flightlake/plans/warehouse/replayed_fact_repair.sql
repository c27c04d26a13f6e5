WITH stretches AS (
    SELECT flight_id AS first_id,
           list(struct_pack(*COLUMNS(* EXCLUDE flight_id))) OVER (
               ORDER BY flight_id RANGE BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS content
    FROM stored_facts
    QUALIFY len(content) = 5
),
replays AS (
    SELECT first_id FROM stretches QUALIFY first_id > min(first_id) OVER (PARTITION BY content) + 4
)
SELECT * FROM stored_facts
WHERE flight_id NOT IN (SELECT unnest(range(first_id, first_id + 5)) FROM replays)
