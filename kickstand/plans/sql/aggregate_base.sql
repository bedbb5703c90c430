SELECT city, country, count(DISTINCT sign) AS vehicles_num, avg(COLUMNS(['lat', 'lng'])),
    sum(energylevel) / count(*) AS energy_level_avg, min(energylevel)::DOUBLE AS energy_level_min,
    max(energylevel)::DOUBLE AS energy_level_max, dd, mm, yyyy
FROM pings
GROUP BY ALL
