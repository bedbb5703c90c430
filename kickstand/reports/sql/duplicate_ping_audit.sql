WITH versions AS (SELECT dd, sign, time, count(*) AS versions FROM (SELECT DISTINCT * FROM pings) GROUP BY ALL),
moments AS (
    SELECT dd, sum(versions) AS distinct_num, count(*) FILTER (versions > 1) AS conflicts FROM versions GROUP BY dd
),
signs AS (SELECT dd, sign, count(*) AS sign_rows, count(DISTINCT code) AS codes FROM pings GROUP BY ALL)
SELECT dd, sum(sign_rows)::BIGINT AS rows_num, (rows_num - max(distinct_num))::BIGINT AS repeated_num,
    max(conflicts) AS conflicts_num, count(*) FILTER (codes > 1) AS shared_signs_num,
    first(sign ORDER BY sign_rows DESC, sign) AS top_sign, max(sign_rows) AS top_sign_rows
FROM signs
JOIN moments USING (dd)
GROUP BY dd
