-- Every last-activity text with its instant in Unix seconds, null if it is unreadable.
SELECT lastactivity, instant
FROM (
    SELECT lastactivity,
        regexp_extract(
            lastactivity,
            '\A(\d{4}-\d\d-\d\d)T(\d\d):([0-5]\d):([0-5]\d)(?:\.\d{1,9})?(?:Z|([+-])(\d\d):([0-5]\d))\z',
            ['day', 'h', 'm', 's', 'side', 'offset_h', 'offset_m']
        ) AS part,
        coalesce(try_cast(part['offset_h'] AS INT) * 60 + try_cast(part['offset_m'] AS INT), 0) AS offset_minutes,
        CASE WHEN part['h'] < '24' AND offset_minutes <= 18 * 60 THEN
            epoch(try_cast(part['day'] || ' ' || part['h'] || ':' || part['m'] || ':' || part['s'] AS TIMESTAMP))
            - if(part['side'] = '-', -60, 60) * offset_minutes
        END AS instant
    FROM (SELECT DISTINCT lastactivity FROM pings)
)
