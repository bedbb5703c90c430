WITH rides AS (
    SELECT city, country, sign, make_timestamp(end_time::BIGINT * 1000000)::DATE AS ride_date FROM $measured_rides
),
calendar AS (
    SELECT city, country,
        unnest((SELECT generate_series(min(ride_date), max(ride_date), INTERVAL 1 DAY) FROM rides))::DATE AS ride_date
    FROM (SELECT DISTINCT city, country FROM rides)
),
days AS (
    SELECT city, country, ride_date, count(sign) AS rides_num
    FROM calendar
    LEFT JOIN rides USING (city, country, ride_date)
    GROUP BY ALL
)
SELECT today.*, avg(past.rides_num) FILTER (today.ride_date - past.ride_date < 7) AS rides_avg_7d,
    max(today.rides_num - past.rides_num) FILTER (today.ride_date - past.ride_date = 7) AS week_change
FROM days today
JOIN days past USING (city, country)
WHERE past.ride_date <= today.ride_date
GROUP BY ALL
