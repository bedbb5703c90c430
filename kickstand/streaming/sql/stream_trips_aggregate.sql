SELECT * FROM $aggregate_trips
