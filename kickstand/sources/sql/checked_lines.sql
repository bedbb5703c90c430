-- Every archived line with its fields as text and its leftmost fault.
WITH layout(source, position, name, kind, required, max_length) AS (
    VALUES
        ('ping', 1, 'city', 'text', true, 50), ('ping', 2, 'country', 'text', true, 50),
        ('ping', 3, 'lat', 'double', true, NULL), ('ping', 4, 'lng', 'double', true, NULL),
        ('ping', 5, 'model', 'text', false, 10), ('ping', 6, 'sign', 'text', true, 10),
        ('ping', 7, 'code', 'text', false, 10), ('ping', 8, 'energylevel', 'int', true, NULL),
        ('ping', 9, 'energytype', 'text', false, 10), ('ping', 10, 'lastactivity', 'text', false, 50),
        ('ping', 11, 'manufacturer', 'text', false, 10), ('ping', 12, 'provider', 'text', false, 10),
        ('ping', 13, 'time', 'int', true, NULL), ('ping', 14, 'yyyy', 'text', true, 4),
        ('ping', 15, 'mm', 'text', true, 7), ('ping', 16, 'dd', 'text', true, 10),
        ('ping', 17, 'category', 'text', false, 20),
        ('weather', 1, 'date', 'text', true, 10), ('weather', 2, 'city', 'text', true, 50),
        ('weather', 3, 'country', 'text', true, 50), ('weather', 4, 'temperature_min', 'int', true, NULL),
        ('weather', 5, 'temperature_max', 'int', true, NULL), ('weather', 6, 'rain', 'double', true, NULL),
        ('weather', 7, 'humidity', 'int', true, NULL)
),
split AS (
    SELECT *,
        regexp_extract_all(line || sep, '("(?:[^"\r\n]|"")*"|[^"\r\n' || sep || ']*)' || sep, 1) AS raw,
        [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS texts,
        len(raw) = width AND array_to_string([f || sep FOR f IN raw], '') = line || sep AS well_formed
    FROM (
        SELECT *, 'ping' AS source, ',' AS sep, 17 AS width FROM ping_lines
        UNION ALL
        SELECT *, 'weather', ';', 7 FROM weather_lines
    )
),
faults AS (
    SELECT source, line_id, position, name,
        CASE
            WHEN text IS NULL THEN if(required, 'missing', NULL)
            WHEN kind = 'int' AND (NOT regexp_full_match(text, '-?[0-9]+') OR try_cast(text AS INTEGER) IS NULL)
                THEN 'number'
            WHEN kind = 'double' AND NOT (
                regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
            ) THEN 'number'
            WHEN length(text) > max_length THEN 'length'
        END AS fault
    FROM (SELECT source, line_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS position FROM split)
    JOIN layout USING (source, position)
    WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, line_id ORDER BY position) = 1
)
SELECT source, line_id, file_id, path, file_day, is_current, texts,
    CASE
        WHEN NOT well_formed THEN 'shape'
        WHEN fault IS NOT NULL THEN fault
        WHEN source = 'ping' AND texts[16] <> file_day THEN 'wrong_day'
    END AS reason,
    CASE reason WHEN 'shape' THEN NULL WHEN 'wrong_day' THEN 'dd' ELSE name END AS column_name
FROM split
LEFT JOIN faults USING (source, line_id)
LEFT JOIN $delivered_files USING (file_id)
