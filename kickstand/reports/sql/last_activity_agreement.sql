SELECT provider, type, count(*) AS trips_num, count(instant) AS readable_num,
    count(*) FILTER (instant BETWEEN start_time AND end_time) AS confirmed_num,
    confirmed_num / nullif(readable_num, 0) AS confirmed_share
FROM $calculate_trips
LEFT JOIN $activity_times USING (lastactivity)
GROUP BY provider, type
