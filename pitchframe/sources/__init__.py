"""Readers and writers: Parquet, CSV, JDBC, the standings feed and landed files."""
