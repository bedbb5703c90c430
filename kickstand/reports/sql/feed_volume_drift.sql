WITH dated AS (
    SELECT * FROM pings
    WHERE regexp_full_match(dd, '\d{4}-\d\d-\d\d') AND dd >= '0001' AND try_cast(dd AS DATE) IS NOT NULL
),
volumes AS (
    SELECT city, country, dd, count(*) AS pings_num,
        count(DISTINCT (city, country, sign, code, time, lat, lng, energylevel)) AS distinct_num
    FROM dated
    GROUP BY GROUPING SETS ((city, country, dd), (dd))
),
days AS (
    SELECT part.city, part.country, file.dd, coalesce(pings_num, 0) AS pings_num,
        coalesce(distinct_num, 0) AS distinct_num
    FROM (SELECT city, country, min(dd) AS launch FROM volumes GROUP BY ALL) part
    JOIN (SELECT DISTINCT dd FROM dated) file ON file.dd >= launch
    LEFT JOIN volumes
        ON (volumes.city, volumes.country, volumes.dd) IS NOT DISTINCT FROM (part.city, part.country, file.dd)
)
SELECT *,
    CASE
        WHEN pings_num = 0 THEN 'missing'
        WHEN pings_num >= distinct_num * 1.5 THEN 'doubled'
        WHEN usual_pings IS NULL THEN 'unknown'
        WHEN distinct_num * 1.5 <= usual_pings THEN 'drop'
        WHEN distinct_num >= usual_pings * 1.5 THEN 'surge'
        ELSE 'usual'
    END AS verdict
FROM (
    SELECT *, if(count(*) OVER past_week >= 3, median(distinct_num) OVER past_week, NULL) AS usual_pings
    FROM days
    WINDOW past_week AS (PARTITION BY city, country ORDER BY dd ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
