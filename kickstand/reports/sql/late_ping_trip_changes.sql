WITH merged AS $merge_late_pings
SELECT sign, dd, end_time,
    CASE WHEN o.type IS NULL THEN 'added' WHEN n.type IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.type AS old_type, n.type AS new_type, o.time_diff AS old_time_diff, n.time_diff AS new_time_diff
FROM $calculate_trips o
FULL JOIN (WITH pings AS (FROM merged) FROM $calculate_trips) n USING (sign, dd, end_time)
WHERE (o.type, o.start_time, o.start_energy, o.end_energy, o.start_lat, o.start_lng, o.end_lat, o.end_lng)
    IS DISTINCT FROM
    (n.type, n.start_time, n.start_energy, n.end_energy, n.start_lat, n.start_lng, n.end_lat, n.end_lng)
