"""Readers and writers: Parquet tables, JSON and XML records, JDBC, and
versioned table folders that replace their content atomically."""
