-- The warehouse's nine fixed-date holidays.
SELECT *
FROM (VALUES (1, '01-01', 'Año Nuevo'),
             (2, '05-01', 'Día del Trabajo'),
             (3, '06-30', 'Día del Ejército'),
             (4, '09-15', 'Día de la Independencia'),
             (5, '10-20', 'Revolución'),
             (6, '11-01', 'Día de Todos los Santos'),
             (7, '12-24', 'Nochebuena'),
             (8, '12-25', 'Navidad'),
             (9, '12-31', 'Año Viejo')) AS holiday(holiday_id, month_day, description)
