"""Reports on demand, locations, vehicles and data quality. Each takes DataFrames and returns a DataFrame."""
