"""I/O for Parquet directories, CSV, JDBC and scratch tables, and atomic publishing."""
