SELECT *,
    2 * 6371000 * asin(sqrt(least(1,
        sin(radians(end_lat - start_lat) / 2) ^ 2
        + cos(radians(start_lat)) * cos(radians(end_lat)) * sin(radians(end_lng - start_lng) / 2) ^ 2
    ))) AS distance_m,
    distance_m / time_diff * 3.6 AS speed_kmh,
    speed_kmh <= 30 AS plausible
FROM $calculate_trips
WHERE type = 'ride'
