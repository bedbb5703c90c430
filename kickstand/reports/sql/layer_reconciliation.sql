SELECT staged.*, coalesce(total, 0)::BIGINT AS aggregated_num, aggregated_num = trips_num AS balanced
FROM (
    SELECT dd, count(*) AS pings_num,
        count(*) FILTER (time_diff IS NULL) AS first_num,
        count(*) FILTER (type <> '_') AS trips_num,
        count(time_diff) FILTER (type = '_') AS dropped_num
    FROM $ping_pairs
    GROUP BY dd
) staged
LEFT JOIN (SELECT dd, sum(trips_num) AS total FROM $aggregate_trips GROUP BY dd) USING (dd)
