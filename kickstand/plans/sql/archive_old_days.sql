SELECT dd,
    CASE
        WHEN NOT (regexp_full_match(dd, '\d{4}-\d\d-\d\d') AND dd >= '0001' AND dd < '2021-03-04') THEN 'kept'
        WHEN try_cast(dd AS DATE) IS NULL THEN 'kept'
        ELSE if(accepted, 'archived', 'held')
    END AS action,
    if(action = 'archived', 0, pings_num) AS staging_rows,
    pings_num - staging_rows AS archive_rows,
    stored_num AS trip_rows,
    time_sum
FROM (SELECT dd, count(*) AS pings_num, sum(time)::BIGINT AS time_sum FROM pings GROUP BY dd)
JOIN $checked_trip_write USING (dd)
