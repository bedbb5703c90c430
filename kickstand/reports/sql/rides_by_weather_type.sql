SELECT city, country, coalesce(d.weather_type, 'Unknown') AS weather_type, count(*) AS days_num,
    sum(vehicles_num)::BIGINT AS vehicle_days, sum(d.rides_num)::BIGINT AS rides_num,
    sum(d.rides_num) / sum(vehicles_num) AS rides_per_vehicle_day,
    sum(ride_duration_avg * d.rides_num) / sum(d.rides_num) AS duration_avg
FROM $city_day_dashboard d
GROUP BY ALL
