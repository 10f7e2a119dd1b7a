"""Sources and sinks: Parquet tables, CSV feeds bound by header, zone writers, landing checks."""
