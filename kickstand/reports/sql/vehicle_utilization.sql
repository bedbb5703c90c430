SELECT sign, dd, max(time)::BIGINT - min(time) AS observed_seconds,
    sum(if(type = 'ride', time_diff, 0))::BIGINT AS ride_seconds,
    sum(if(type = 'charge', time_diff, 0))::BIGINT AS charge_seconds,
    sum(if(type = 'maintenance', time_diff, 0))::BIGINT AS maintenance_seconds,
    observed_seconds - ride_seconds - charge_seconds - maintenance_seconds AS idle_seconds,
    count(*) FILTER (type = 'ride') AS rides_num,
    ride_seconds / nullif(observed_seconds, 0) AS ride_share
FROM $ping_pairs
GROUP BY sign, dd
