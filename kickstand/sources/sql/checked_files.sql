-- Every delivery with the number of its lines and of its bad lines.
SELECT f.*, count(l.line_id) AS lines_num, count(l.reason) AS bad_num
FROM $delivered_files f
LEFT JOIN $checked_lines l ON l.file_id = f.file_id AND l.source = if(f.path = 'weather.csv', 'weather', 'ping')
GROUP BY ALL
