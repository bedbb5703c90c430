SELECT city, country, active_date, count(*) AS active_num,
    count(*) FILTER (active_date = list_min(dates)) AS new_num,
    count(*) FILTER (list_contains(dates, active_date - 1)) AS retained_num,
    active_num - new_num - retained_num AS returned_num,
    count(*) FILTER (active_date = list_max(dates)) AS last_seen_num
FROM (
    SELECT *, unnest(dates) AS active_date
    FROM (SELECT city, country, sign, list(DISTINCT utc_date) AS dates FROM $dated_pings GROUP BY ALL)
)
GROUP BY city, country, active_date
