SELECT dd, count(*) AS pings_num,
    count(*) FILTER (utc_date::VARCHAR < dd) AS late_num,
    count(*) FILTER (utc_date::VARCHAR > dd) AS early_num,
    count(*) FILTER (mm <> dd[:7]) AS bad_mm_num,
    count(*) FILTER (yyyy <> dd[:4]) AS bad_yyyy_num,
    min(utc_date)::VARCHAR AS oldest_day
FROM $dated_pings
GROUP BY dd
