SELECT sign, dd, end_time, count(DISTINCT other) FILTER (metres <= 200) AS nearby_num,
    min(metres) FILTER (metres <= 200) AS nearest_m, max(energylevel) FILTER (metres <= 200) AS best_energy
FROM (
    SELECT r.sign, r.dd, r.end_time, p.sign AS other, p.energylevel,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(lat - start_lat) / 2) ^ 2
            + cos(radians(start_lat)) * cos(radians(lat)) * sin(radians(lng - start_lng) / 2) ^ 2
        ))) AS metres
    FROM $measured_rides r
    LEFT JOIN pings p ON p.time BETWEEN r.start_time::BIGINT - 120 AND r.start_time AND p.sign <> r.sign
)
GROUP BY ALL
