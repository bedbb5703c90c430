SELECT city, country, from_lat, from_lng, to_lat, to_lng, rides_num AS rides_estimate,
    sum(rides_num) OVER (PARTITION BY city, country)::BIGINT AS city_rides
FROM $ride_flows
QUALIFY rides_estimate * 100 >= city_rides
