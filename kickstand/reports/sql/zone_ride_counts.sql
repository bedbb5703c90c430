WITH points AS (
    SELECT (sign, dd, end_time) AS ride, unnest([true, false]) AS is_start,
        unnest([start_lat, end_lat]) AS lat, unnest([start_lng, end_lng]) AS lng
    FROM $measured_rides
),
inside AS (
    SELECT zone_id, ride, is_start
    FROM points
    JOIN $zone_edges ON lat >= least(lat1, lat2) AND lat < greatest(lat1, lat2) AND lng BETWEEN west AND east
    GROUP BY ALL
    HAVING count(*) FILTER (lng < lng1 + (lng2 - lng1) * (lat - lat1) / (lat2 - lat1)) % 2 = 1
)
SELECT zone_id, kind, count(*) FILTER (is_start) AS starts_num, count(*) FILTER (NOT is_start) AS ends_num,
    count(ride) - count(DISTINCT ride) AS internal_num
FROM city_zones
LEFT JOIN inside USING (zone_id)
GROUP BY ALL
