SELECT * FROM $calculate_trips
