SELECT *, rides_num / sum(rides_num) OVER (PARTITION BY city, country, from_lat, from_lng) AS origin_share
FROM (
    SELECT city, country, floor(start_lat * 200)::BIGINT AS from_lat, floor(start_lng * 200)::BIGINT AS from_lng,
        floor(end_lat * 200)::BIGINT AS to_lat, floor(end_lng * 200)::BIGINT AS to_lng,
        count(*) AS rides_num, avg(time_diff) AS duration_avg
    FROM $measured_rides
    GROUP BY ALL
)
