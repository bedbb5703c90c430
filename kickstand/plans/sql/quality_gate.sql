SELECT check_no, table_name, count(dd) AS num_records, count(dd) > 0 AS passed
FROM $core_table_days
GROUP BY ALL
