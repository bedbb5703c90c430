SELECT * FROM $delivered_trips_aggregate
WHERE dd = '2021-03-01'
    AND EXISTS (SELECT 1 FROM $load_weather_file)
    AND dd NOT IN (SELECT dd FROM $load_ping_files WHERE greatest(length(city), length(country)) > 25)
