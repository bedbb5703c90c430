SELECT sign, dd, end_time, city, country, distance_m, speed_kmh, plausible FROM $measured_rides
