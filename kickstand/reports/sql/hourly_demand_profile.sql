SELECT city, country, isodow(moment) >= 6 AS weekend, hour(moment)::INTEGER AS hour_of_day,
    count(*) FILTER (is_ride) AS rides_num,
    count(*) FILTER (NOT is_ride) / 30 AS vehicle_hours,
    rides_num / nullif(vehicle_hours, 0) AS rides_per_vehicle_hour
FROM (
    SELECT DISTINCT city, country, sign, make_timestamp(time::BIGINT * 1000000) AS moment, false AS is_ride
    FROM pings
    UNION ALL
    SELECT city, country, sign, make_timestamp(start_time::BIGINT * 1000000), true FROM $measured_rides
)
GROUP BY city, country, weekend, hour_of_day
