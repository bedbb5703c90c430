SELECT dd, type, count(sign) AS trips_num, count(DISTINCT sign) AS vehicles_num, avg(time_diff) AS duration_avg
FROM (SELECT DISTINCT dd, unnest(['ride', 'charge', 'maintenance']) AS type FROM pings)
LEFT JOIN $calculate_trips USING (dd, type)
GROUP BY ALL
