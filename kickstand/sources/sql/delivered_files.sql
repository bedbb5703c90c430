-- Every delivery, with its date if it is a ping file and whether its path still holds it.
SELECT *,
    CASE WHEN path = strftime(try_cast(path[23:32] AS DATE), '%Y/%m/mobility-data-%Y-%m-%d.csv')
        THEN path[23:32] END AS file_day,
    row_number() OVER (PARTITION BY path ORDER BY delivered_at DESC, file_id DESC) = 1 AS is_current
FROM deliveries
