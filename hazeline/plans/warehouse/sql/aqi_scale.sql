SELECT *
FROM (VALUES ('Good', '-inf'::DOUBLE, 50),
             ('Moderate', 50, 100),
             ('Unhealthy for Sensitive Groups', 100, 150),
             ('Unhealthy', 150, 200),
             ('Very Unhealthy', 200, 300),
             ('Hazardous', 300, 'inf'::DOUBLE)) AS bands(label, above, up_to)
