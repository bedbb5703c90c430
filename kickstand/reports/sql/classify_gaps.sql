SELECT sign, dd, time AS end_time, time_diff, energylevel_diff, moved, type FROM $ping_pairs WHERE time_diff >= 150
