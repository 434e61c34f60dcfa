"""Readers and writers: tables, text, JSON, CSV, Parquet, JDBC, Kafka, sockets."""
