-- The pair of sign and code stands in for the sign, so that the trip rule sees one vehicle per pair.
WITH cleaned AS MATERIALIZED (SELECT * REPLACE (to_json([sign, code])::VARCHAR AS sign) FROM $cleaned_pings),
waits AS (
    WITH pings AS (FROM cleaned)
    SELECT trip.city, trip.country, least(trip.end_energy::BIGINT, 99) // 20 * 20 AS energy_band,
        ceil((spell.end_time::BIGINT - spell.start_time) / 60) AS minutes, ride.plausible IS TRUE AS is_ride
    FROM $parking_spells spell
    JOIN $calculate_trips trip ON (trip.sign, trip.dd, trip.end_time) = (spell.sign, spell.dd, spell.start_time)
    LEFT JOIN $measured_rides ride ON (ride.sign, ride.dd, ride.start_time) = (spell.sign, spell.dd, spell.end_time)
),
one_by_one AS (
    SELECT *,
        1 - is_ride::INT / row_number() OVER (PARTITION BY city, country, energy_band ORDER BY minutes DESC, is_ride)
            AS passed_over
    FROM waits
)
SELECT city, country, energy_band, count(*) AS waits_num, count(*) FILTER (is_ride) AS rides_num,
    1 - product(if(minutes <= 15, passed_over, 1)) AS rented_15min,
    1 - product(if(minutes <= 60, passed_over, 1)) AS rented_60min,
    1 - product(if(minutes <= 240, passed_over, 1)) AS rented_240min
FROM one_by_one
GROUP BY ALL
