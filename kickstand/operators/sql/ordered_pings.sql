-- All pings, numbered in the order that settles every tie.
SELECT *,
    row_number() OVER (
        ORDER BY time, lat, lng, energylevel, city, country, model NULLS FIRST, sign, code NULLS FIRST,
            energytype NULLS FIRST, lastactivity NULLS FIRST, manufacturer NULLS FIRST, provider NULLS FIRST,
            yyyy, mm, dd, category NULLS FIRST
    ) AS ping_no
FROM pings
