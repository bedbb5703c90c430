WITH pings AS MATERIALIZED $load_ping_files,
gaps AS (
    SELECT sign, dd, nullif(type, '_') AS live,
        CASE
            WHEN time_diff >= 10800 THEN 'maintenance'
            WHEN time_diff >= 150 AND moved AND energylevel_diff <= 0 THEN 'ride'
            WHEN time_diff >= 150 AND energylevel_diff >= 20 THEN 'charge'
        END AS trial,
        -- The limits in which the trip table is narrower than a loaded file.
        category IS NULL OR energytype IS NULL OR greatest(length(city), length(country)) > 25
            OR length(category) > 15 AS is_violating
    FROM $ping_pairs
),
stored AS (
    SELECT sign, dd,
        if(bool_or(is_violating AND live IS NOT NULL) OVER (PARTITION BY dd), NULL, live) AS live_type,
        if(bool_or(is_violating AND trial IS NOT NULL) OVER (PARTITION BY dd), NULL, trial) AS trial_type
    FROM gaps
)
SELECT dd, live_type, trial_type, count(*) AS trips_num, count(DISTINCT sign) AS vehicles_num
FROM stored
WHERE coalesce(live_type, trial_type) IS NOT NULL
GROUP BY ALL
