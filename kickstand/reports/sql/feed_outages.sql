WITH trips AS $calculate_trips,
outages AS (
    SELECT city, country, time AS silent_from, lead(time) OVER (PARTITION BY city, country ORDER BY time) AS silent_to
    FROM pings
    QUALIFY silent_to::BIGINT - silent_from >= 600
)
SELECT *,
    (
        SELECT count(DISTINCT sign) FROM pings p
        WHERE p.city = o.city AND p.country = o.country AND time BETWEEN silent_from::BIGINT - 120 AND silent_from
    ) AS vehicles_before,
    (
        SELECT count(*) FROM trips t
        WHERE t.city = o.city AND t.country = o.country AND start_time <= silent_from AND end_time >= silent_to
    ) AS trips_spanning
FROM outages o
