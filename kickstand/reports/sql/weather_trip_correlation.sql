WITH days AS (
    SELECT city, country, type, dd, count(sign) AS trips
    FROM (SELECT DISTINCT city, country, dd, unnest(['ride', 'charge', 'maintenance']) AS type FROM pings)
    LEFT JOIN $calculate_trips USING (city, country, dd, type)
    GROUP BY ALL
),
figures AS (
    SELECT dd, avg(temperature_avg) AS temperature, avg(rain) AS rain, avg(humidity) AS humidity
    FROM $transform_weather
    GROUP BY dd
)
SELECT city, country, type, count(temperature) AS days_num,
    round(nullif(corr(trips, temperature), 'NaN'), 6) AS temperature_corr,
    round(nullif(corr(trips, rain), 'NaN'), 6) AS rain_corr,
    round(nullif(corr(trips, humidity), 'NaN'), 6) AS humidity_corr
FROM days
LEFT JOIN figures USING (dd)
GROUP BY city, country, type
