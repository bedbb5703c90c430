SELECT * EXCLUDE (line_id)
FROM $stream_file_ingest
WHERE dd IN (SELECT file_day FROM $checked_files WHERE is_current AND bad_num = 0)
