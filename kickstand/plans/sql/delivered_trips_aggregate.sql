-- The trip aggregate after a run over every date that has a file.
WITH pings AS MATERIALIZED $load_ping_files, weather_days AS $load_weather_file
SELECT * FROM $aggregate_trips
WHERE dd IN (SELECT dd FROM $checked_trip_write WHERE accepted)
    AND EXISTS (SELECT 1 FROM $checked_files WHERE path = 'weather.csv' AND is_current AND bad_num = 0)
