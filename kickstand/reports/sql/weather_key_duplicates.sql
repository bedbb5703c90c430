SELECT dd, rows_num, versions_num, coalesce(trips, 0) AS trips_num, trips_num * (rows_num - 1) AS surplus_trips
FROM (SELECT date AS dd, count(*) AS rows_num, count(DISTINCT w) AS versions_num FROM weather_days w GROUP BY date)
LEFT JOIN (SELECT dd, count(*) AS trips FROM $calculate_trips GROUP BY dd) USING (dd)
WHERE rows_num > 1
