WITH marked AS (
    SELECT sign, time, energylevel, ping_no, energylevel < 20 AS is_low,
        is_low AND lag(energylevel, 1, 100) OVER (PARTITION BY sign ORDER BY ping_no) >= 20 AS begins
    FROM $ordered_pings
)
SELECT sign, episode_no, min(time) AS start_time, max(time) FILTER (is_low) AS end_time,
    min(energylevel) AS min_energy, min(time) FILTER (NOT is_low) AS recovered_time,
    recovered_time::BIGINT - start_time AS wait_seconds
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY sign ORDER BY ping_no) AS episode_no FROM marked)
WHERE episode_no > 0
GROUP BY sign, episode_no
