SELECT dd, count(type) AS trips_num,
    count(type) FILTER (
        category IS NULL OR energytype IS NULL OR greatest(length(city), length(country)) > 25
        OR greatest(length(category), length(code), length(sign)) > 15 OR length(mm) > 7 OR length(yyyy) > 4
        OR greatest(length(dd), length(energytype), length(manufacturer), length(model), length(provider)) > 10
    ) AS violating_num,
    violating_num = 0 AS accepted,
    if(accepted, trips_num, 0) AS stored_num
FROM (SELECT DISTINCT dd FROM pings)
LEFT JOIN $calculate_trips USING (dd)
GROUP BY dd
