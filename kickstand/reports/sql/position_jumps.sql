SELECT sign, dd, count(*) AS steps_num, count(*) FILTER (metres > 500) AS jumps_num, max(metres) AS longest_m
FROM (
    SELECT sign, dd,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(lat_diff) / 2) ^ 2
            + cos(radians(start_lat)) * cos(radians(lat)) * sin(radians(lng_diff) / 2) ^ 2
        ))) AS metres
    FROM $ping_pairs
    WHERE time_diff > 0 AND time_diff < 150
)
GROUP BY sign, dd
HAVING jumps_num > 0
