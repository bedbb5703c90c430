SELECT sign, time, lat, lng, energylevel, city, country,
    min(time) OVER (PARTITION BY sign) AS first_time, count(*) OVER (PARTITION BY sign) AS pings_num
FROM pings
QUALIFY pings_num = row_number() OVER (PARTITION BY sign ORDER BY time, lat, lng, energylevel, city, country)
