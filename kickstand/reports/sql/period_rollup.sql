SELECT place_level, period_level, type,
    if(place_level <> 'all', t.country, NULL) AS country,
    if(place_level = 'city', t.city, NULL) AS city,
    if(period_level <> 'all', t.yyyy, NULL) AS yyyy,
    if(period_level IN ('month', 'day'), t.mm, NULL) AS mm,
    if(period_level = 'day', t.dd, NULL) AS dd,
    count(*) AS trips_num, count(DISTINCT sign) AS vehicles_num, avg(time_diff) AS duration_avg
FROM (
    SELECT *, unnest(['all', 'year', 'month', 'day']) AS period_level
    FROM (SELECT *, unnest(['all', 'country', 'city']) AS place_level FROM $calculate_trips)
) t
GROUP BY ALL
