-- The possible readings, with tidy signs and filed under the day of their time.
SELECT * REPLACE (
    translate(trim(sign, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sign,
    utc_date::VARCHAR AS dd
)
FROM $dated_pings
WHERE NOT (lat = 0 AND lng = 0) AND energylevel BETWEEN 0 AND 100
