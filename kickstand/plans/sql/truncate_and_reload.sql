SELECT truncated, dd, count(*) AS rows_num, count(DISTINCT sign) AS vehicles_num
FROM (
    SELECT unnest([false, true]) AS truncated, dd, sign FROM $load_ping_files WHERE dd = '2021-03-02'
    UNION ALL
    SELECT false, dd, sign FROM pings WHERE dd <> '2021-03-02'
)
GROUP BY ALL
