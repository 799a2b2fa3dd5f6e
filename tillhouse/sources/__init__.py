"""Table sources and sinks: Parquet directories, catalog schemas, JDBC databases and CSV."""
