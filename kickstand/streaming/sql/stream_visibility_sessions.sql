SELECT sign, min(time) AS start_time, max(time) AS end_time, count(*) AS pings_num, min(energylevel) AS min_energy
FROM (
    SELECT *, count(*) FILTER (silence >= 150) OVER (PARTITION BY sign ORDER BY time) AS session_no
    FROM (SELECT *, time::BIGINT - lag(time) OVER (PARTITION BY sign ORDER BY time) AS silence FROM pings)
)
GROUP BY sign, session_no
