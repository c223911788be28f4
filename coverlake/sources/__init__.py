"""Readers and writers for Parquet inputs, CSV, JDBC, shared scratch space and the table store."""
