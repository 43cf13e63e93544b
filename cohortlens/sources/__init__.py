"""Readers and writers: Parquet tables, headed CSV, JDBC and chart datasets."""
