"""Data sources and sinks: Parquet tables, REST APIs, JDBC and JSON files."""
