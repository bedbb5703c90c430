-- The day of every row of the six tables, and one row without a day for each table.
WITH tables(check_no, table_name) AS (
    VALUES (1, 'mobility_staging'), (2, 'mobility_trips'), (3, 'trips_aggregate'), (4, 'base_aggregate'),
        (5, 'weather_staging'), (6, 'weather')
)
SELECT check_no, table_name, dd
FROM tables
JOIN (
    SELECT 1 AS check_no, dd FROM pings
    UNION ALL SELECT 2, dd FROM $calculate_trips
    UNION ALL SELECT 3, dd FROM $aggregate_trips
    UNION ALL SELECT 4, dd FROM $aggregate_base
    UNION ALL SELECT 5, date FROM weather_days
    UNION ALL SELECT 6, dd FROM $transform_weather
    UNION ALL SELECT check_no, NULL FROM tables
) USING (check_no)
