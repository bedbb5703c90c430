WITH pings AS MATERIALIZED $load_ping_files,
files AS MATERIALIZED (SELECT path, file_day AS dd, bad_num, lines_num FROM $checked_files WHERE is_current),
base AS (
    SELECT dd, count(*) AS rows_num, max(greatest(length(city), length(country))) <= 25 AS fits
    FROM $aggregate_base
    GROUP BY dd
),
totals AS (SELECT dd, count(*) AS rows_num, sum(trips_num) AS trips FROM $delivered_trips_aggregate GROUP BY dd)
SELECT dd,
    CASE
        WHEN path IS NULL THEN 'missing'
        WHEN bad_num > 0 THEN 'refused'
        WHEN NOT accepted OR NOT fits OR NOT EXISTS (FROM files WHERE path = 'weather.csv' AND bad_num = 0)
            THEN 'failed'
        ELSE 'ok'
    END AS status,
    if(bad_num = 0, lines_num, 0) AS staging_rows,
    coalesce(stored_num, 0) AS trip_rows,
    if(fits, base.rows_num, 0) AS base_rows,
    coalesce(totals.rows_num, 0) AS aggregate_rows,
    coalesce(totals.trips, 0)::BIGINT AS trips_num
FROM (SELECT (DATE '2021-03-01' + range::INTEGER)::VARCHAR AS dd FROM range(10))
LEFT JOIN files USING (dd)
LEFT JOIN $checked_trip_write USING (dd)
LEFT JOIN base USING (dd)
LEFT JOIN totals USING (dd)
