SELECT sign, cycle_no, max(end_time) FILTER (is_refill) AS start_time,
    max(end_energy) FILTER (is_refill) AS start_energy, count(*) FILTER (type = 'ride') AS rides_num,
    sum(if(type = 'ride', time_diff, 0)) AS ride_seconds,
    sum(if(type = 'ride', t.start_energy - end_energy, 0)) AS energy_used,
    cycle_no < max(refills) AS closed
FROM (
    SELECT *, energylevel_diff >= 10 AS is_refill,
        count(*) FILTER (is_refill) OVER (PARTITION BY sign ORDER BY end_time, dd) AS cycle_no,
        count(*) FILTER (is_refill) OVER (PARTITION BY sign) AS refills
    FROM $calculate_trips
) t
WHERE cycle_no > 0
GROUP BY sign, cycle_no
