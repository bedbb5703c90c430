SELECT sign, dd, time, time_parsed, time_diff, lat_diff, lng_diff, energylevel_diff FROM $ping_pairs
