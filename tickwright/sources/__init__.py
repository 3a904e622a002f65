"""Data sources and sinks: Parquet directories, tables, Kafka and JDBC."""
