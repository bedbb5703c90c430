SELECT date AS dd, city, country, temperature_min, temperature_max,
    ((temperature_min::BIGINT + temperature_max) // 2)::DOUBLE AS temperature_avg, rain, humidity,
    if(temperature_avg > 7, 'Very good', if(temperature_avg > 5, 'Medium', 'Bad')) AS weather_type
FROM weather_days
