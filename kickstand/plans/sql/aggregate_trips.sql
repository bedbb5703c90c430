SELECT t.city, t.country, t.type, count(*) AS trips_num, count(DISTINCT t.sign) AS utilized_vehicles_num,
    avg(t.time_diff) AS trips_duration_avg, min(t.time_diff) AS trips_duration_min,
    max(t.time_diff) AS trips_duration_max, avg(t.start_energy) AS start_energy_avg,
    avg(t.end_energy) AS end_energy_avg, w.temperature_avg, w.weather_type, dd, t.mm, t.yyyy
FROM $calculate_trips t
LEFT JOIN $transform_weather w USING (dd)
GROUP BY ALL
