SELECT * REPLACE (coalesce(carrier_delay, 0) AS carrier_delay,
                  coalesce(weather_delay, 0) AS weather_delay,
                  coalesce(nas_delay, 0) AS nas_delay,
                  coalesce(security_delay, 0) AS security_delay,
                  coalesce(late_aircraft_delay, 0) AS late_aircraft_delay)
FROM flights
WHERE coalesce(COLUMNS('.*_time'), 1) BETWEEN 1 AND 2400
