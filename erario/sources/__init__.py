"""Data sources and sinks: the remote API, CSV directories, Parquet and the warehouse."""
