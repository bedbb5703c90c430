-- Every ping with the one before it on the same sign and day, and the type of the gap between them.
SELECT *,
    CASE
        WHEN time_diff >= 18000 THEN 'maintenance'
        WHEN time_diff >= 150 AND moved AND energylevel_diff <= 0 THEN 'ride'
        WHEN time_diff >= 150 AND energylevel_diff >= 10 THEN 'charge'
        ELSE '_'
    END AS type
FROM (
    SELECT *,
        strftime(make_timestamp(time::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') AS time_parsed,
        time::DOUBLE - start_time AS time_diff,
        lat - start_lat AS lat_diff,
        lng - start_lng AS lng_diff,
        energylevel - start_energy AS energylevel_diff,
        abs(lat - start_lat) >= 0.0005::DOUBLE OR abs(lng - start_lng) >= 0.0005::DOUBLE AS moved
    FROM (
        SELECT *,
            lag(time) OVER vehicle_day AS start_time,
            lag(lat) OVER vehicle_day AS start_lat,
            lag(lng) OVER vehicle_day AS start_lng,
            lag(energylevel::DOUBLE) OVER vehicle_day AS start_energy
        FROM $ordered_pings
        WINDOW vehicle_day AS (PARTITION BY sign, dd ORDER BY ping_no)
    )
)
