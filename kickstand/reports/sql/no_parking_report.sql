SELECT zone_id, sign, dd, count(DISTINCT time) AS pings_num, min(time) AS first_time, max(time) AS last_time
FROM (
    SELECT zone_id, sign, dd, time, lat, lng
    FROM (SELECT DISTINCT sign, dd, time, lat, lng FROM pings)
    JOIN $zone_edges ON lat >= least(lat1, lat2) AND lat < greatest(lat1, lat2) AND lng BETWEEN west AND east
    WHERE kind = 'no_parking'
    GROUP BY ALL
    HAVING count(*) FILTER (lng < lng1 + (lng2 - lng1) * (lat - lat1) / (lat2 - lat1)) % 2 = 1
)
GROUP BY ALL
