SELECT sign, dd, t.city, t.country, type, end_time, time_diff, temperature_avg, rain, humidity, weather_type
FROM $calculate_trips t
LEFT JOIN $transform_weather USING (dd)
