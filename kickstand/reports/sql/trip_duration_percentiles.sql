SELECT city, country, type, count(*) AS trips_num, quantile_cont(time_diff, 0.5) AS duration_p50,
    quantile_cont(time_diff, 0.9) AS duration_p90, quantile_cont(time_diff, 0.99) AS duration_p99
FROM $calculate_trips
GROUP BY ALL
