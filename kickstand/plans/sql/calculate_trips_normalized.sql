WITH scaled AS (
    SELECT * EXCLUDE (type, energylevel_diff, start_energy),
        round_even(start_energy / nullif(day_max, 0) * 100 * 10, 0) / 10 AS scaled_start,
        round_even(energylevel::DOUBLE / nullif(day_max, 0) * 100 * 10, 0) / 10 AS scaled_end,
        scaled_end - scaled_start AS gain
    FROM (SELECT *, max(energylevel) OVER (PARTITION BY dd) AS day_max FROM $ping_pairs)
)
SELECT category, city, code, country, dd, scaled_end AS end_energy, lat AS end_lat, lng AS end_lng,
    time AS end_time, gain AS energylevel_diff, energytype, lastactivity, manufacturer, mm, model, provider, sign,
    scaled_start AS start_energy, start_lat, start_lng, start_time, time_diff, time_parsed,
    CASE
        WHEN time_diff >= 18000 THEN 'maintenance'
        WHEN time_diff >= 150 AND moved AND gain <= 0 THEN 'ride'
        WHEN time_diff >= 150 AND gain >= 10 THEN 'charge'
    END AS type,
    yyyy
FROM scaled
WHERE type IS NOT NULL
