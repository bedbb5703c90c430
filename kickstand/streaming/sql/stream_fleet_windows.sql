SELECT city, country, floor(time / 600)::BIGINT * 600 AS window_start, count(*) AS pings_num,
    count(DISTINCT sign) AS vehicles_num, count(DISTINCT sign) FILTER (energylevel < 20) AS low_vehicles_num,
    avg(energylevel) AS energy_level_avg
FROM pings
GROUP BY ALL
