"""Data sources and sinks: input directories, the message log, and Parquet and JDBC tables."""
