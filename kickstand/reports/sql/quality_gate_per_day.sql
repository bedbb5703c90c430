SELECT table_name, days.dd, count(*) FILTER (stored.dd = days.dd) AS num_records, num_records > 0 AS passed
FROM (SELECT DISTINCT dd FROM pings) days
JOIN $core_table_days stored ON stored.dd = days.dd OR stored.dd IS NULL
GROUP BY table_name, days.dd
