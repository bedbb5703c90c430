"""Data sources and sinks: supplier files, Parquet datasets and the warehouse."""
