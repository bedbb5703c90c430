WITH RECURSIVE busy AS (
    SELECT city, country, floor(lat * 1000)::BIGINT AS y, floor(lng * 1000)::BIGINT AS x,
        count(*) FILTER (is_start) AS starts, count(*) FILTER (NOT is_start) AS ends
    FROM (
        SELECT city, country, unnest([true, false]) AS is_start,
            unnest([start_lat, end_lat]) AS lat, unnest([start_lng, end_lng]) AS lng
        FROM $measured_rides
    )
    GROUP BY ALL
    HAVING count(*) >= 5
),
reached AS (
    SELECT city, country, y, x, [y, x] AS origin FROM busy
    UNION
    SELECT city, country, busy.y, busy.x, origin
    FROM reached
    JOIN busy USING (city, country)
    WHERE abs(busy.y - reached.y) <= 1 AND abs(busy.x - reached.x) <= 1
)
SELECT city, country, origin[1] AS cell_lat, origin[2] AS cell_lng, count(*) AS cells_num,
    sum(starts)::BIGINT AS starts_num, sum(ends)::BIGINT AS ends_num
FROM busy
JOIN (SELECT city, country, y, x, min(origin) AS origin FROM reached GROUP BY ALL) USING (city, country, y, x)
GROUP BY ALL
