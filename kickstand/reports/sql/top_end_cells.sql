SELECT city, country, type,
    row_number() OVER (PARTITION BY city, country, type ORDER BY trips_num DESC, cell_lat, cell_lng)::INTEGER
        AS cell_rank,
    cell_lat, cell_lng, trips_num, vehicles_num
FROM (
    SELECT city, country, type, floor(end_lat * 1000)::BIGINT AS cell_lat,
        floor(end_lng * 1000)::BIGINT AS cell_lng, count(*) AS trips_num, count(DISTINCT sign) AS vehicles_num
    FROM $calculate_trips
    GROUP BY ALL
)
QUALIFY cell_rank <= 10
