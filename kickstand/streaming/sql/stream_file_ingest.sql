SELECT line_id, texts[1] AS city, texts[2] AS country, texts[3]::DOUBLE AS lat, texts[4]::DOUBLE AS lng,
    texts[5] AS model, texts[6] AS sign, texts[7] AS code, texts[8]::INTEGER AS energylevel,
    texts[9] AS energytype, texts[10] AS lastactivity, texts[11] AS manufacturer, texts[12] AS provider,
    texts[13]::INTEGER AS time, texts[14] AS yyyy, texts[15] AS mm, texts[16] AS dd, texts[17] AS category
FROM $checked_lines
WHERE source = 'ping' AND file_day IS NOT NULL AND is_current AND reason IS NULL
