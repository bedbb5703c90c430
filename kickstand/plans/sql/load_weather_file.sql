SELECT texts[1] AS date, texts[2] AS city, texts[3] AS country, texts[4]::INTEGER AS temperature_min,
    texts[5]::INTEGER AS temperature_max, texts[6]::DOUBLE AS rain, texts[7]::INTEGER AS humidity
FROM $checked_lines
WHERE source = 'weather'
    AND file_id IN (SELECT file_id FROM $checked_files WHERE path = 'weather.csv' AND is_current AND bad_num = 0)
