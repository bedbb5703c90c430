SELECT * FROM pings
UNION
SELECT * EXCLUDE (message_id, received_at) FROM late_pings
