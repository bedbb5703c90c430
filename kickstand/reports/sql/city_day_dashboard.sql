WITH fleet AS (
    SELECT city, country, dd, count(DISTINCT sign) AS vehicles_num, avg(energylevel) AS energy_level_avg
    FROM pings
    GROUP BY ALL
),
warmest AS (
    SELECT DISTINCT ON (dd) dd, temperature_avg, weather_type FROM $transform_weather ORDER BY temperature_avg DESC
)
SELECT city, country, dd, vehicles_num, energy_level_avg,
    count(*) FILTER (type = 'ride') AS rides_num,
    count(*) FILTER (type = 'charge') AS charges_num,
    count(*) FILTER (type = 'maintenance') AS maintenances_num,
    count(DISTINCT sign) FILTER (type = 'ride') AS ridden_vehicles_num,
    ridden_vehicles_num / vehicles_num AS utilization,
    avg(time_diff) FILTER (type = 'ride') AS ride_duration_avg,
    temperature_avg, weather_type
FROM fleet
LEFT JOIN $calculate_trips USING (city, country, dd)
LEFT JOIN warmest USING (dd)
GROUP BY city, country, dd, vehicles_num, energy_level_avg, temperature_avg, weather_type
