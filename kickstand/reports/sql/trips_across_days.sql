SELECT sign,
    CASE
        WHEN time_diff >= 18000 THEN 'maintenance'
        WHEN time_diff >= 150 AND move >= 0.0005::DOUBLE AND energylevel_diff <= 0 THEN 'ride'
        WHEN time_diff >= 150 AND energylevel_diff >= 10 THEN 'charge'
    END AS type,
    city, country, start_time, time AS end_time, start_dd, dd AS end_dd, time_diff, energylevel_diff,
    start_dd <> dd AS crosses_day
FROM (
    SELECT *, lag(time) OVER vehicle AS start_time, lag(dd) OVER vehicle AS start_dd,
        time::DOUBLE - start_time AS time_diff,
        energylevel::DOUBLE - lag(energylevel) OVER vehicle AS energylevel_diff,
        greatest(abs(lat - lag(lat) OVER vehicle), abs(lng - lag(lng) OVER vehicle)) AS move
    FROM $ordered_pings
    WINDOW vehicle AS (PARTITION BY sign ORDER BY ping_no)
)
WHERE type IS NOT NULL
