WITH files AS (
    SELECT *, file_day::DATE AS day, (SELECT count(*) FROM ping_lines l WHERE l.file_id = f.file_id) AS lines
    FROM $delivered_files f
    WHERE file_day IS NOT NULL
),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM files)
SELECT day::VARCHAR AS dd, count(file_id) AS deliveries_num,
    CASE
        WHEN count(file_id) = 0 THEN 'missing'
        WHEN min(delivered_at) <= day + INTERVAL 31 HOUR THEN 'on_time'
        ELSE 'late'
    END AS status,
    floor((epoch_us(min(delivered_at)) - epoch_us(day + INTERVAL 31 HOUR)) / 1e6)::BIGINT AS delay_seconds,
    max(lines) FILTER (is_current) AS lines_num
FROM calendar
LEFT JOIN files USING (day)
GROUP BY day
