SELECT sign, time AS last_seen, time::BIGINT + 18000 AS alert_time,
    lead(time) OVER (PARTITION BY sign ORDER BY time) AS back_time
FROM (SELECT DISTINCT sign, time FROM pings)
QUALIFY coalesce(back_time, max(time) OVER ()) >= alert_time
