WITH settings AS (
    SELECT *, unnest([5, 10, 20]) AS charge_threshold
    FROM (
        SELECT *, unnest([10800, 18000, 28800]) AS maintenance_threshold
        FROM (SELECT *, unnest([500, 1000]) AS min_move_micro FROM (SELECT unnest([150, 300]) AS min_gap))
    )
)
SELECT settings.*,
    count(*) FILTER (
        time_diff < maintenance_threshold AND energylevel_diff <= 0
        AND greatest(abs(lat_diff), abs(lng_diff)) >= min_move_micro / 1e6
    ) AS rides_num,
    count(*) FILTER (time_diff < maintenance_threshold AND energylevel_diff >= charge_threshold) AS charges_num,
    count(*) FILTER (time_diff >= maintenance_threshold) AS maintenances_num
FROM settings
LEFT JOIN $ping_pairs ON time_diff >= min_gap
GROUP BY ALL
