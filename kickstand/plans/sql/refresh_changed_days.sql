WITH merged AS $merge_late_pings
SELECT * FROM (WITH pings AS (FROM merged) FROM $aggregate_trips)
