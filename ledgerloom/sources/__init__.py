"""Sources and sinks: input folders, keyed Parquet tables, topics and JDBC."""
