SELECT file_id, file_day AS dd, lines_num, lines_num - bad_num AS loaded_num, bad_num AS quarantined_num,
    (SELECT count(DISTINCT sign) FROM $stream_file_ingest s WHERE s.dd = file_day) AS vehicles_num
FROM $checked_files
WHERE is_current AND file_day IS NOT NULL
