WITH trips AS MATERIALIZED $calculate_trips
SELECT 'provider' AS role, provider AS audience, city, country, dd, type, time_diff, sign, code, start_time, end_time,
    start_lat, start_lng, end_lat, end_lng
FROM trips
WHERE provider <> ''
UNION ALL BY NAME
SELECT 'authority' AS role, country AS audience, city, country, dd, type, time_diff, start_time, end_time,
    start_lat, start_lng, end_lat, end_lng
FROM trips
UNION ALL BY NAME
SELECT 'analyst' AS role, 'all' AS audience, city, country, dd, type, time_diff
FROM trips
WHERE type = 'ride'
