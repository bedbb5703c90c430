WITH last_pings AS (
    SELECT *, max(time) OVER ()::BIGINT AS clock
    FROM $cleaned_pings
    QUALIFY row_number() OVER (
        PARTITION BY sign, code
        ORDER BY time DESC, lat DESC, lng DESC, energylevel DESC, city DESC, country DESC, lastactivity DESC NULLS LAST
    ) = 1
)
SELECT sign, code, city, country, time, lat, lng, energylevel,
    CASE
        WHEN clock - time >= 3 * 86400 THEN 'missing'
        WHEN energylevel < 20 THEN 'low_battery'
        WHEN clock - instant >= 2 * 86400 THEN 'idle'
    END AS reason
FROM last_pings
LEFT JOIN $activity_times USING (lastactivity)
WHERE reason IS NOT NULL
