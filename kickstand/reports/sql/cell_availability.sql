SELECT cells.*, served_slots / city_slots AS availability
FROM (
    SELECT city, country, floor(lat * 200)::BIGINT AS cell_lat, floor(lng * 200)::BIGINT AS cell_lng,
        count(DISTINCT sign) AS vehicles_num,
        count(DISTINCT floor(time / 600)) FILTER (energylevel >= 20) AS served_slots
    FROM pings
    GROUP BY ALL
) cells
JOIN (SELECT city, country, count(DISTINCT floor(time / 600)) AS city_slots FROM pings GROUP BY ALL)
    USING (city, country)
