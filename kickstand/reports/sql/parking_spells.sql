SELECT sign, dd, min(time) AS start_time, max(time) AS end_time, arg_min(lat, ping_no) AS lat,
    arg_min(lng, ping_no) AS lng, count(*) AS pings_num,
    arg_max(energylevel, ping_no)::BIGINT - arg_min(energylevel, ping_no) AS energy_change,
    max(nullif(next_type, '_')) AS ended_by
FROM (
    SELECT *, count(nullif(type, '_')) OVER vehicle_day AS spell_no, lead(type) OVER vehicle_day AS next_type
    FROM $ping_pairs
    WINDOW vehicle_day AS (PARTITION BY sign, dd ORDER BY ping_no)
)
GROUP BY sign, dd, spell_no
