SELECT category, city, code, country, dd, energylevel::DOUBLE AS end_energy, lat AS end_lat, lng AS end_lng,
    time AS end_time, energylevel_diff, energytype, lastactivity, manufacturer, mm, model, provider, sign,
    start_energy, start_lat, start_lng, start_time, time_diff, time_parsed, type, yyyy
FROM $ping_pairs
WHERE type <> '_'
