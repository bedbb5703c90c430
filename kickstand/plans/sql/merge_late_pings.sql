SELECT * FROM pings p
WHERE NOT EXISTS (
    SELECT 1 FROM late_pings l WHERE l.sign = p.sign AND l.time = p.time AND l.code IS NOT DISTINCT FROM p.code
)
UNION ALL
SELECT * EXCLUDE (message_id, received_at) FROM late_pings
QUALIFY row_number() OVER (PARTITION BY sign, code, time ORDER BY received_at DESC, message_id DESC) = 1
