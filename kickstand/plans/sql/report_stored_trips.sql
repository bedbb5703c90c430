WITH trips AS MATERIALIZED (
    SELECT *
    FROM (VALUES ('2021-03-01', '2021-03-01'), ('2021-03-01', '2021-03-10')) ranges (first_dd, last_dd)
    JOIN $calculate_trips ON dd BETWEEN first_dd AND last_dd
),
starts AS (
    SELECT first_dd, last_dd, city, country, type, floor(start_lat * 1000)::BIGINT AS start_cell_lat,
        floor(start_lng * 1000)::BIGINT AS start_cell_lng, count(*) AS starts_num
    FROM trips
    GROUP BY ALL
),
ends AS (
    SELECT first_dd, last_dd, city, country, type, floor(end_lat * 1000)::BIGINT AS end_cell_lat,
        floor(end_lng * 1000)::BIGINT AS end_cell_lng, count(*) AS ends_num
    FROM trips
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT first_dd, last_dd, city, country, type, count(*) AS trips_num, count(DISTINCT dd) AS days_num,
        count(DISTINCT sign) AS vehicles_num, avg(time_diff) AS duration_avg
    FROM trips
    GROUP BY ALL
)
NATURAL JOIN (
    SELECT DISTINCT ON (last_dd, city, country, type) * FROM starts
    ORDER BY starts_num DESC, start_cell_lat, start_cell_lng
)
NATURAL JOIN (
    SELECT DISTINCT ON (last_dd, city, country, type) * FROM ends
    ORDER BY ends_num DESC, end_cell_lat, end_cell_lng
)
