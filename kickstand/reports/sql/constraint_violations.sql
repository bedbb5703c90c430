WITH text_values AS (
    SELECT 'mobility_staging' AS table_name, *
    FROM (SELECT dd AS day, * EXCLUDE (lat, lng, energylevel, time) FROM pings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (day))))
    UNION ALL
    SELECT 'mobility_trips', *
    FROM (
        SELECT dd AS day, category, city, code, country, dd, energytype, manufacturer, mm, model, provider, sign, yyyy
        FROM $calculate_trips
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (day))))
    UNION ALL
    SELECT *
    FROM (
        SELECT 'base_aggregate' AS table_name, dd AS day, city, country, yyyy, mm, dd FROM $aggregate_base
        UNION ALL
        SELECT 'trips_aggregate', dd, city, country, yyyy, mm, dd FROM $aggregate_trips
    )
    UNPIVOT (value FOR column_name IN (city, country, yyyy, mm, dd))
)
SELECT table_name, column_name, if(value IS NULL, 'not_null', 'max_length') AS rule,
    count(*) AS violations_num, count(DISTINCT day) AS days_num, min(day) AS first_dd
FROM text_values
WHERE value IS NULL AND table_name = 'mobility_trips' AND column_name IN ('category', 'energytype')
    OR length(value) > CASE
        WHEN column_name IN ('city', 'country') THEN if(table_name = 'mobility_staging', 50, 25)
        WHEN column_name IN ('category', 'sign', 'code') AND table_name = 'mobility_trips' THEN 15
        WHEN column_name = 'category' THEN 20
        WHEN column_name = 'lastactivity' THEN 50
        WHEN column_name = 'yyyy' THEN 4
        WHEN column_name = 'mm' THEN 7
        ELSE 10
    END
GROUP BY ALL
