SELECT city, country, floor(lat * 200)::BIGINT AS cell_lat, floor(lng * 200)::BIGINT AS cell_lng,
    count(*) FILTER (type = 'ride' AND flow < 0) AS rides_out,
    count(*) FILTER (type = 'ride' AND flow > 0) AS rides_in,
    count(*) FILTER (type <> 'ride' AND flow < 0) AS service_out,
    count(*) FILTER (type <> 'ride' AND flow > 0) AS service_in,
    sum(flow)::BIGINT AS net_flow
FROM (
    SELECT city, country, type, unnest([start_lat, end_lat]) AS lat, unnest([start_lng, end_lng]) AS lng,
        unnest([-1, 1]) AS flow
    FROM $calculate_trips
)
GROUP BY ALL
