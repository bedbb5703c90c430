WITH rides AS $measured_rides,
moments AS (
    SELECT city, country, dd, r.sign, r.start_time, count(*) AS under_way
    FROM rides r
    JOIN rides other USING (city, country, dd)
    WHERE other.start_time <= r.start_time AND r.start_time < other.end_time
    GROUP BY ALL
)
SELECT city, country, dd, count(*) AS rides_num, max(under_way) AS peak_rides,
    first(start_time ORDER BY under_way DESC, start_time) AS peak_time
FROM moments
GROUP BY ALL
