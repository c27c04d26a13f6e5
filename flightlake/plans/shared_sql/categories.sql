-- The delay categories with the whole minutes that each covers.
SELECT *
FROM (VALUES (1, 'A tiempo', -1e18, 0),
             (2, 'Leve', 1, 15),
             (3, 'Moderado', 16, 60),
             (4, 'Fuerte', 61, 180),
             (5, 'Crítico', 181, 1e18)) AS category(position, label, low, high)
