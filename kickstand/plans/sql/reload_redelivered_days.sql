SELECT file_id, file_day AS dd, bad_num = 0 AS accepted,
    lag(if(bad_num = 0, lines_num, 0), 1, 0) OVER (PARTITION BY path ORDER BY delivered_at, file_id) AS rows_before,
    if(bad_num = 0, lines_num, 0) AS rows_after
FROM $checked_files
WHERE file_day IS NOT NULL
