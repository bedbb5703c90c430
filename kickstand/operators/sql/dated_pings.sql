-- All pings with the UTC date of their time.
SELECT *, make_timestamp(time::BIGINT * 1000000)::DATE AS utc_date FROM pings
