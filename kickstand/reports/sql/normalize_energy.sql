SELECT sign, dd, time, energylevel, max(energylevel) OVER (PARTITION BY dd) AS day_max,
    round_even(energylevel::DOUBLE / nullif(day_max, 0) * 100 * 10, 0) / 10 AS energy_scaled
FROM pings
