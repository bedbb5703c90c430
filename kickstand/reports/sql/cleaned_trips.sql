-- The pair of sign and code stands in for the sign, so that the trip rule sees one vehicle per pair.
WITH cleaned AS (SELECT * REPLACE ([sign, code] AS sign) FROM $cleaned_pings)
SELECT sign[1] AS sign, code, dd, type, city, country, start_time, end_time, start_lat, start_lng, end_lat, end_lng,
    energylevel_diff
FROM (WITH pings AS (FROM cleaned) FROM $calculate_trips)
