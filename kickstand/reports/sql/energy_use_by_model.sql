SELECT manufacturer, model, count(*) AS rides_num, count(DISTINCT sign) AS vehicles_num,
    sum(distance_m / 1000) AS distance_km, sum(start_energy - end_energy) AS energy_used,
    energy_used / nullif(distance_km, 0) AS energy_per_km
FROM $measured_rides
WHERE plausible
GROUP BY manufacturer, model
